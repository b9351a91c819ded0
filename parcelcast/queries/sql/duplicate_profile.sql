SELECT table_name, row_count, unique_keys, row_count - unique_keys AS surplus_rows, row_count - versions AS exact_copies
FROM (
    SELECT 'shop_orders', count(*), count(DISTINCT order_id), count(DISTINCT t) FROM shop_orders AS t
    UNION ALL SELECT 'customers', count(*), count(DISTINCT customer_id), count(DISTINCT t) FROM customers AS t
    UNION ALL SELECT 'products', count(*), count(DISTINCT product_id), count(DISTINCT t) FROM products AS t
    UNION ALL SELECT 'sellers', count(*), count(DISTINCT seller_id), count(DISTINCT t) FROM sellers AS t
    UNION ALL SELECT 'order_reviews', count(*), count(DISTINCT review_id), count(DISTINCT t) FROM order_reviews AS t
    UNION ALL SELECT 'order_items', count(*), count(DISTINCT (order_id, order_item_id)), count(DISTINCT t)
        FROM raw_items AS t
    UNION ALL SELECT 'order_payments', count(*), count(DISTINCT (order_id, payment_sequential)), count(DISTINCT t)
        FROM order_payments AS t
    UNION ALL SELECT 'category_translation', count(*), count(DISTINCT product_category_name), count(DISTINCT t)
        FROM category_translation AS t
    UNION ALL SELECT
        'geolocation', count(*), count(DISTINCT (geolocation_zip_code_prefix, geolocation_lat, geolocation_lng)),
        count(DISTINCT t)
        FROM geolocation AS t
) AS counted (table_name, row_count, unique_keys, versions)
