SELECT
    count(*) AS total_completed,
    count(*) FILTER (sla_status = 'On Time') AS on_time_count,
    count(*) FILTER (sla_status = 'Violated') AS violated_count,
    100 * on_time_count / nullif(total_completed, 0) AS on_time_rate,
    100 * violated_count / nullif(total_completed, 0) AS violation_rate,
    avg(sla_promised_days) AS avg_sla_promised,
    median(sla_promised_days) AS median_sla_promised,
    avg(delivery_time_real_days) AS avg_delivery_real,
    median(delivery_time_real_days) AS median_delivery_real,
    avg(sla_deviation_days) AS avg_deviation,
    median(sla_deviation_days) AS median_deviation,
    coalesce(avg(sla_deviation_days) FILTER (sla_status = 'Violated'), 0) AS avg_violation_days,
    coalesce(max(sla_deviation_days) FILTER (sla_status = 'Violated'), 0) AS max_violation_days,
    count(predicted_delivery_date) AS total_with_predictions
FROM sla_order_status
