SELECT
    order_id,
    avg(delayed_time) OVER (ORDER BY purchased NULLS LAST, order_id ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING)
        AS global_delay_rolling_30d
FROM master_orders
