SELECT
    order_id, customer_unique_id, customer_state, customer_city, delay_days, is_late_delivery,
    if(customer_unique_id IS NULL, NULL, previous) AS num_previous_orders,
    if(customer_unique_id IS NULL, 0, coalesce(late_share, 0)) AS avg_previous_delay_rate,
    CASE WHEN num_previous_orders > 3 THEN 'loyal' WHEN num_previous_orders > 0 THEN 'regular' ELSE 'new' END
        AS customer_loyalty_level,
    nullif(count(customer_city) OVER (PARTITION BY customer_city), 0) AS customer_city_order_count
FROM (
    SELECT
        *,
        (delay_days > 0)::INT AS is_late_delivery,
        count(*) OVER earlier AS previous,
        avg((delay_days > 0)::INT) OVER earlier AS late_share
    FROM detailed_orders
    WHERE export = 1 AND is_clean
    WINDOW earlier AS (
        PARTITION BY customer_unique_id ORDER BY purchased NULLS LAST, order_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
