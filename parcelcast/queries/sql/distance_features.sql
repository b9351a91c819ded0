SELECT
    order_id, customer_lat, customer_lng, seller_lat, seller_lng,
    distance_km,
    ln(1 + distance_km) AS log_distance,
    if(distance_km > 1000, 1, 0) AS is_long_distance,
    if(freight_value > 0, distance_km / freight_value, 0) AS distance_per_freight
FROM (SELECT *, coalesce(shipping_distance_km, median(shipping_distance_km) OVER ()) AS distance_km FROM master_orders)
