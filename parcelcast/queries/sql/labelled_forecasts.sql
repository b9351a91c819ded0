SELECT
    order_id, model_name, scored_at,
    forecast_days AS predicted_delay_days,
    CASE
        WHEN forecast_days <= -2 THEN 'Muy Adelantado'
        WHEN forecast_days <= 0 THEN 'Adelantado'
        WHEN forecast_days <= 3 THEN 'A Tiempo'
        WHEN forecast_days <= 7 THEN 'Leve Retraso'
        ELSE 'Retraso Grave'
    END AS delay_category,
    CASE
        WHEN forecast_days <= 0 THEN 'Bajo'
        WHEN forecast_days <= 3 THEN 'Medio'
        WHEN forecast_days <= 7 THEN 'Alto'
        ELSE 'Crítico'
    END AS risk_level
FROM latest_forecasts
