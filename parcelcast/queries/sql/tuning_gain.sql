SELECT
    max(mae) FILTER (model_name = 'boosted_baseline') AS baseline_mae,
    max(mae) FILTER (model_name = 'boosted_tuned') AS tuned_mae,
    max(rmse) FILTER (model_name = 'boosted_baseline') AS baseline_rmse,
    max(rmse) FILTER (model_name = 'boosted_tuned') AS tuned_rmse,
    max(r2) FILTER (model_name = 'boosted_baseline') AS baseline_r2,
    max(r2) FILTER (model_name = 'boosted_tuned') AS tuned_r2,
    100 * (baseline_mae - tuned_mae) / nullif(baseline_mae, 0) AS mae_gain_pct,
    100 * (tuned_r2 - baseline_r2) / nullif(baseline_r2, 0) AS r2_gain_pct
FROM forecast_model_ranking
