SELECT
    order_id,
    delayed_time,
    forecast_days AS delayed_time_predicted,
    delayed_time - forecast_days AS prediction_error,
    abs(prediction_error) AS prediction_error_abs
FROM master_orders
JOIN latest_forecasts USING (order_id)
