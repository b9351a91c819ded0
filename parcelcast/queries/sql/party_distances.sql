-- The great-circle distance of every customer and seller who share an order.
SELECT
    customer_id,
    seller_id,
    2 * 6371 * asin(sqrt(
        pow(sin(radians(seller_lat - customer_lat) / 2), 2)
        + cos(radians(customer_lat)) * cos(radians(seller_lat)) * pow(sin(radians(seller_lng - customer_lng) / 2), 2)
    )) AS shipping_distance_km
FROM (SELECT DISTINCT customer_id, seller_id FROM parsed_orders JOIN order_items USING (order_id))
JOIN located_customers USING (customer_id)
JOIN located_sellers USING (seller_id)
