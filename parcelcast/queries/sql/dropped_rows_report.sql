WITH rules(table_name, rule_name, rule_number) AS (
    VALUES
        ('orders', 'not_delivered', 1), ('orders', 'has_null', 2), ('orders', 'repeated', 3),
        ('orders', 'unknown_delay', 4), ('orders', 'outlier', 5),
        ('order_payments', 'zero_installments', 1), ('order_payments', 'void', 2),
        ('products', 'has_null', 1), ('products', 'zero_weight', 2)
), delays AS (
    SELECT *, floor(epoch(order_delivered_customer_date - order_estimated_delivery_date) / 86400) AS delay
    FROM parsed_orders WHERE export = 1
), fates AS (
    SELECT 'orders' AS table_name, CASE
        WHEN order_status IS DISTINCT FROM 'delivered' THEN 1
        WHEN NOT is_clean THEN 2
        WHEN row_number() OVER (PARTITION BY order_id) > 1 THEN 3
        WHEN delay IS NULL THEN 4
        WHEN delay NOT BETWEEN -3 AND 12 THEN 5
    END AS dropped_by
    FROM delays
    UNION ALL
    SELECT 'order_payments', CASE
        WHEN payment_installments = 0 THEN 1 WHEN payment_type = 'not_defined' AND payment_value = 0 THEN 2
    END
    FROM order_payments
    UNION ALL
    SELECT 'products', CASE
        WHEN product_category_name IS NULL
            OR isnan(product_weight_g + product_length_cm + product_height_cm + product_width_cm) IS NOT FALSE THEN 1
        WHEN product_weight_g = 0 THEN 2
    END
    FROM products
)
SELECT
    rules.*,
    count(fates.table_name) FILTER (dropped_by IS NULL OR dropped_by >= rule_number) AS rows_in,
    count(*) FILTER (dropped_by = rule_number) AS rows_dropped,
    rows_in - rows_dropped AS rows_out,
    100 * rows_dropped / nullif(rows_in, 0) AS dropped_pct
FROM rules LEFT JOIN fates ON rules.table_name = fates.table_name
GROUP BY 1, 2, 3
