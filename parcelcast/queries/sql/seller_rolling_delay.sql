SELECT
    order_id,
    avg(delay) OVER last_7 AS seller_delay_rolling_7d,
    coalesce(stddev_samp(delay) OVER last_7, 0) AS seller_delay_std_rolling_7d,
    max(delay) OVER last_7 AS seller_delay_max_rolling_7d,
    avg(delay) OVER last_30 AS seller_delay_rolling_30d,
    coalesce(stddev_samp(delay) OVER last_30, 0) AS seller_delay_std_rolling_30d,
    max(delay) OVER last_30 AS seller_delay_max_rolling_30d,
    avg(delay) OVER last_90 AS seller_delay_rolling_90d,
    coalesce(stddev_samp(delay) OVER last_90, 0) AS seller_delay_std_rolling_90d,
    max(delay) OVER last_90 AS seller_delay_max_rolling_90d
FROM (SELECT *, if(seller_id IS NULL, NULL, delayed_time::DOUBLE) AS delay FROM master_orders)
WINDOW
    last_7 AS (PARTITION BY seller_id ORDER BY purchased, order_id ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING),
    last_30 AS (PARTITION BY seller_id ORDER BY purchased, order_id ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING),
    last_90 AS (PARTITION BY seller_id ORDER BY purchased, order_id ROWS BETWEEN 90 PRECEDING AND 1 PRECEDING)
