SELECT
    count(*) AS total_with_predictions,
    count(*) FILTER (sla_status_predicted = 'On Time') AS predicted_on_time_count,
    count(*) FILTER (sla_status_predicted = 'Violated') AS predicted_violated_count,
    100 * predicted_on_time_count / nullif(total_with_predictions, 0) AS predicted_on_time_rate,
    100 * predicted_violated_count / nullif(total_with_predictions, 0) AS predicted_violation_rate,
    100 * avg((sla_status = sla_status_predicted)::INT) AS sla_classification_accuracy,
    avg(abs(prediction_error_sla)) AS prediction_mae_sla,
    sqrt(avg(pow(prediction_error_sla, 2))) AS prediction_rmse_sla,
    avg(delivery_time_predicted_days) AS avg_delivery_predicted,
    median(delivery_time_predicted_days) AS median_delivery_predicted
FROM sla_order_status
WHERE predicted_delivery_date IS NOT NULL
