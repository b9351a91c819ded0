SELECT
    product_category_name,
    count(*) AS order_count,
    avg(delayed_time) AS avg_delay,
    avg(forecast_days) AS avg_predicted,
    row_number() OVER (ORDER BY avg(delayed_time) DESC, product_category_name NULLS LAST)::INT AS delay_rank
FROM master_orders
LEFT JOIN latest_forecasts USING (order_id)
GROUP BY product_category_name
