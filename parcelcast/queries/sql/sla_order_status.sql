SELECT
    order_id,
    date_diff('second', approved, estimated) / 86400 AS sla_promised_days,
    date_diff('second', approved, delivered) / 86400 AS delivery_time_real_days,
    delivery_time_real_days - sla_promised_days AS sla_deviation_days,
    CASE sla_deviation_days > 0 WHEN true THEN 'Violated' WHEN false THEN 'On Time' ELSE 'Unknown' END AS sla_status,
    estimated + to_microseconds(round(forecast_days * 86400e6)::BIGINT) AS predicted_delivery_date,
    date_diff('microsecond', approved, predicted_delivery_date) / 86400e6 AS delivery_time_predicted_days,
    delivery_time_predicted_days - sla_promised_days AS sla_deviation_predicted,
    CASE sla_deviation_predicted > 0 WHEN true THEN 'Violated' WHEN false THEN 'On Time' ELSE 'Unknown' END
        AS sla_status_predicted,
    delivery_time_real_days - delivery_time_predicted_days AS prediction_error_sla
FROM master_orders
LEFT JOIN latest_forecasts USING (order_id)
