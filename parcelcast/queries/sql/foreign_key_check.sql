SELECT
    child_table, child_column, parent_table,
    count(*) AS child_rows,
    count(*) FILTER (key IS NULL) AS null_rows,
    count(key) FILTER (defined IS NULL) AS orphan_rows,
    count(DISTINCT key) FILTER (defined IS NULL) AS orphan_keys
FROM (
    SELECT 'orders', 'customer_id', 'customers', customer_id FROM clean_orders
    UNION ALL SELECT 'order_items', 'order_id', 'orders', order_id FROM order_items
    UNION ALL SELECT 'order_payments', 'order_id', 'orders', order_id FROM clean_payments
    UNION ALL SELECT 'order_reviews', 'order_id', 'orders', order_id FROM order_reviews
    UNION ALL SELECT 'order_items', 'product_id', 'products', product_id FROM order_items
    UNION ALL SELECT 'order_items', 'seller_id', 'sellers', seller_id FROM order_items
    UNION ALL SELECT 'customers', 'customer_zip_code_prefix', 'geolocation', customer_zip_code_prefix::TEXT
        FROM customers
    UNION ALL SELECT 'sellers', 'seller_zip_code_prefix', 'geolocation', seller_zip_code_prefix::TEXT FROM sellers
    UNION ALL SELECT 'products', 'product_category_name', 'category_translation', product_category_name
        FROM clean_products
) AS children (child_table, child_column, parent_table, key)
LEFT JOIN (
    SELECT 'customers', customer_id, true FROM customers
    UNION SELECT 'orders', order_id, true FROM clean_orders
    UNION SELECT 'products', product_id, true FROM clean_products
    UNION SELECT 'sellers', seller_id, true FROM sellers
    UNION SELECT 'geolocation', geolocation_zip_code_prefix::TEXT, true FROM geolocation
    UNION SELECT 'category_translation', product_category_name, true FROM category_translation
) AS parents (parent_table, key, defined) USING (parent_table, key)
GROUP BY ALL
