SELECT
    count(*) AS total_orders,
    count(late_days) AS late_orders,
    total_orders - late_orders AS on_time_orders,
    100 * late_orders / nullif(total_orders, 0) AS late_rate,
    100 * on_time_orders / nullif(total_orders, 0) AS on_time_rate,
    avg(late_days) AS avg_delay_days,
    median(late_days) AS median_delay_days,
    max(late_days) AS max_delay_days,
    min(late_days) AS min_delay_days,
    stddev_samp(late_days) AS std_delay_days,
    coalesce(avg(review_score) FILTER (delayed_time > 0), 0) AS avg_review_late,
    coalesce(avg(review_score) FILTER (delayed_time <= 0), 0) AS avg_review_on_time,
    coalesce(avg(review_score), 0) AS avg_review_overall,
    avg_review_on_time - avg_review_late AS review_impact,
    avg(abs(delayed_time - forecast_days)) AS model_mae,
    sqrt(avg(pow(delayed_time - forecast_days, 2))) AS model_rmse,
    100 * avg(((delayed_time > 0) = (forecast_days > 0))::INT) AS model_accuracy
FROM (SELECT *, if(delayed_time > 0, delayed_time::DOUBLE, NULL) AS late_days FROM master_orders)
LEFT JOIN latest_forecasts USING (order_id)
