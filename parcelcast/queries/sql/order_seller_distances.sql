SELECT DISTINCT order_id, seller_id, shipping_distance_km, if(shipping_distance_km > 1000, 1, 0) AS is_long_distance
FROM order_items
JOIN (SELECT DISTINCT order_id, customer_id FROM clean_orders) USING (order_id)
LEFT JOIN party_distances USING (customer_id, seller_id)
WHERE seller_id IS NOT NULL
