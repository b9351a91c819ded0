SELECT
    count(*) AS order_count,
    count(same_state) AS known_state_orders,
    count(*) FILTER (same_state = 1) AS same_state_orders,
    100 * avg(same_state) AS same_state_pct,
    count(shipping_distance_km) AS distance_count,
    avg(shipping_distance_km) AS avg_distance_km,
    max(shipping_distance_km) AS max_distance_km
FROM shipping_geography
