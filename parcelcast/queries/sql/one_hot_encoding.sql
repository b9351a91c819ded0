SELECT order_id, source_column, source_column || '_' || level AS indicator, level_index
FROM (
    SELECT
        *,
        dense_rank() OVER (PARTITION BY source_column ORDER BY level)::INT - 1 AS level_index,
        count(DISTINCT level) OVER (PARTITION BY source_column) AS levels
    FROM (
        UNPIVOT master_orders
        ON order_status, product_category_name, payment_type, customer_state, seller_state, customer_city, seller_city
        INTO NAME source_column VALUE level
    )
)
WHERE level_index > 0 AND (levels <= 50 OR source_column NOT LIKE '%city')
