SELECT * FROM usable_forecasts
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY scored_at DESC, forecast_days DESC, model_name) = 1
