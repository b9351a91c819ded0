SELECT
    temporal.*,
    logistics.* EXCLUDE order_id,
    shipping.* EXCLUDE order_id REPLACE (buyer.customer_state AS customer_state),
    paid.* EXCLUDE order_id,
    buyer.* EXCLUDE (order_id, customer_state),
    if(estimated_delivery_days > 0, shipping_distance_km / estimated_delivery_days, NULL) AS distance_per_estimated_day,
    if(estimated_delivery_days > 0, order_item_count / estimated_delivery_days, NULL) AS items_per_estimated_day,
    if(estimated_delivery_days > 0, freight_value / estimated_delivery_days, NULL) AS freight_per_estimated_day,
    if(total_weight > 0, payment_value / total_weight, NULL) AS price_per_weight
FROM temporal_features AS temporal
LEFT JOIN logistics_features AS logistics USING (order_id)
LEFT JOIN shipping_geography AS shipping USING (order_id)
LEFT JOIN payment_features AS paid USING (order_id)
LEFT JOIN customer_features AS buyer USING (order_id)
