WITH errors AS (
    SELECT 'history' AS side, delayed_time, prediction_error AS miss FROM scored_orders
    UNION ALL
    SELECT 'recent', delayed_time, delayed_time - forecast_days FROM holdout_scan JOIN latest_forecasts USING (order_id)
), accuracy AS (
    SELECT
        side,
        count(miss)::DOUBLE AS n_samples,
        avg(abs(miss)) AS mae,
        sqrt(avg(miss * miss)) AS rmse,
        1 - avg(miss * miss) / nullif(var_pop(delayed_time), 0) AS r2,
        median(abs(miss)) AS median_ae,
        100 * avg(abs(miss / (delayed_time + 1e-10))) AS mape,
        100 * avg(abs(miss / (delayed_time + 1e-10))) FILTER (delayed_time <> 0) AS mape_nonzero
    FROM (SELECT unnest(['history', 'recent']) AS side)
    LEFT JOIN errors USING (side)
    GROUP BY side
)
SELECT
    metric,
    max(value) FILTER (side = 'history') AS history_value,
    max(value) FILTER (side = 'recent') AS recent_value,
    100 * (recent_value - history_value) / nullif(history_value, 0) AS drift_pct
FROM accuracy UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS(* EXCLUDE side)))
GROUP BY metric
