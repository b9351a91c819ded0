SELECT
    order_id,
    forecast_days AS predicted_delay_days,
    row_number() OVER (ORDER BY forecast_days DESC, order_id) AS risk_rank,
    avg(forecast_days) OVER () AS avg_high_risk_days,
    max(forecast_days) OVER () AS max_high_risk_days
FROM latest_forecasts
WHERE forecast_days >= 5 AND order_id IN (SELECT order_id FROM recent_orders)
