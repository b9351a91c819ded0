-- Both exports of orders: number 1 is the history, number 2 the recent one.
SELECT
    export, order_id, customer_id, order_status,
    CASE WHEN regexp_full_match(COLUMNS('_(timestamp|at|date)$'), '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
        THEN try_strptime(COLUMNS('_(timestamp|at|date)$'), '%Y-%m-%d %H:%M:%S')
    END,
    order_status = 'delivered'
        AND customer_id || order_purchase_timestamp || order_approved_at || order_delivered_carrier_date
            || order_delivered_customer_date || order_estimated_delivery_date IS NOT NULL AS is_clean
FROM (SELECT 1 AS export, * FROM shop_orders UNION ALL SELECT 2, * FROM recent_orders)
