SELECT order_id, predicted_delay_days, delay_category, risk_level
FROM labelled_forecasts
WHERE order_id IN (SELECT order_id FROM recent_orders)
