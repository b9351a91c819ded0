-- Per table: the rows received, and the rows and keys that survive cleaning.
SELECT
    replace(table_name, 'shop_', '') AS table_name,
    row_count AS received,
    coalesce(kept_rows, row_count) AS kept,
    coalesce(kept_keys, unique_keys) AS keys
FROM duplicate_profile
LEFT JOIN (
    SELECT 'shop_orders', count(*), count(DISTINCT order_id) FROM clean_orders
    UNION ALL SELECT 'order_payments', count(*), count(DISTINCT (order_id, payment_sequential)) FROM clean_payments
    UNION ALL SELECT 'products', count(*), count(DISTINCT product_id) FROM clean_products
) AS cleaned (table_name, kept_rows, kept_keys) USING (table_name)
