SELECT
    run_time,
    model_name,
    strftime(run_time, '%Y-%m-%d %H:%M:%S') AS run_time_text,
    any_value(COLUMNS('_test$') ORDER BY file_path)
FROM run_metrics_history
WHERE coalesce(mae_test, rmse_test, r2_test) IS NOT NULL
GROUP BY run_time, model_name
