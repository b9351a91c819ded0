SELECT
    order_id,
    coalesce(seller.seller_state, 'UNKNOWN') AS seller_state,
    coalesce(customer.customer_state, 'UNKNOWN') AS customer_state,
    (nullif(seller.seller_state, 'UNKNOWN') = nullif(customer.customer_state, 'UNKNOWN'))::INT AS same_state,
    1 - same_state AS is_interstate,
    shipping_distance_km,
    if(shipping_distance_km > 1000, 1, 0) AS is_long_distance
FROM first_lines
LEFT JOIN (SELECT DISTINCT order_id, customer_id FROM clean_orders) USING (order_id)
LEFT JOIN located_customers AS customer USING (customer_id)
LEFT JOIN located_sellers AS seller USING (seller_id)
LEFT JOIN party_distances USING (customer_id, seller_id)
