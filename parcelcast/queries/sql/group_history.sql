SELECT
    order_id,
    avg(in_state) OVER state AS state_avg_delay,
    stddev_samp(in_state) OVER state AS state_std_delay,
    median(in_state) OVER state AS state_median_delay,
    nullif(count(in_state) OVER state, 0) AS state_order_count,
    avg(in_category) OVER category AS category_avg_delay,
    stddev_samp(in_category) OVER category AS category_std_delay,
    median(in_category) OVER category AS category_median_delay,
    nullif(count(in_category) OVER category, 0) AS category_order_count,
    avg(in_origin) OVER origin AS seller_state_avg_delay,
    stddev_samp(in_origin) OVER origin AS seller_state_std_delay,
    avg(in_route) OVER route AS route_avg_delay,
    stddev_samp(in_route) OVER route AS route_std_delay,
    nullif(count(in_route) OVER route, 0) AS route_order_count
FROM (
    SELECT
        *,
        if(customer_state IS NULL, NULL, delayed_time) AS in_state,
        if(product_category_name IS NULL, NULL, delayed_time) AS in_category,
        if(seller_state IS NULL, NULL, delayed_time) AS in_origin,
        if(customer_state IS NULL OR seller_state IS NULL, NULL, delayed_time) AS in_route
    FROM master_orders
)
WINDOW
    state AS (PARTITION BY customer_state),
    category AS (PARTITION BY product_category_name),
    origin AS (PARTITION BY seller_state),
    route AS (PARTITION BY customer_state, seller_state)
