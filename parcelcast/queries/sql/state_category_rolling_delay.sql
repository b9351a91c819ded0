SELECT
    order_id,
    avg(in_state) OVER (state ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) AS state_delay_rolling_30d,
    avg(in_state) OVER (state ROWS BETWEEN 90 PRECEDING AND 1 PRECEDING) AS state_delay_rolling_90d,
    avg(in_category) OVER (category ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) AS category_delay_rolling_30d
FROM (
    SELECT
        *,
        if(customer_state IS NULL, NULL, delayed_time) AS in_state,
        if(product_category_name IS NULL, NULL, delayed_time) AS in_category
    FROM master_orders
)
WINDOW
    state AS (PARTITION BY customer_state ORDER BY purchased NULLS LAST, order_id),
    category AS (PARTITION BY product_category_name ORDER BY purchased NULLS LAST, order_id)
