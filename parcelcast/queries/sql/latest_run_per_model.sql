SELECT model_name, run_time, file_path, COLUMNS('_test$'), count(*) OVER (PARTITION BY model_name) AS run_count
FROM run_metrics_history
QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY run_time DESC, file_path) = 1
