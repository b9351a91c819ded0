-- Every order of both exports with all its details.
SELECT *
FROM order_delays
LEFT JOIN located_customers USING (customer_id)
LEFT JOIN first_lines USING (order_id)
LEFT JOIN (SELECT DISTINCT * FROM clean_products) USING (product_id)
LEFT JOIN (SELECT DISTINCT * FROM category_translation) USING (product_category_name)
LEFT JOIN located_sellers USING (seller_id)
LEFT JOIN party_distances USING (customer_id, seller_id)
LEFT JOIN (
    SELECT * FROM clean_payments QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY payment_sequential) = 1
) USING (order_id)
LEFT JOIN (
    SELECT * FROM clean_order_reviews QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY review_id) = 1
) USING (order_id)
