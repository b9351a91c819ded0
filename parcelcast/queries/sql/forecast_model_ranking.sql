WITH accuracy AS (
    SELECT
        model_name,
        count(*) AS n_samples,
        avg(abs(delayed_time - forecast_days)) AS mae,
        sqrt(avg(pow(delayed_time - forecast_days, 2))) AS rmse,
        1 - avg(pow(delayed_time - forecast_days, 2)) / nullif(var_pop(delayed_time), 0) AS r2
    FROM master_orders
    JOIN (
        SELECT * FROM usable_forecasts
        QUALIFY row_number() OVER (PARTITION BY order_id, model_name ORDER BY scored_at DESC, forecast_days DESC) = 1
    ) USING (order_id)
    GROUP BY model_name
), scored AS (
    SELECT *, round((
        1 - (mae - min(mae) OVER ()) / (max(mae) OVER () - min(mae) OVER () + 1e-10)
        + 1 - (rmse - min(rmse) OVER ()) / (max(rmse) OVER () - min(rmse) OVER () + 1e-10)
        + (r2 - min(r2) OVER ()) / (max(r2) OVER () - min(r2) OVER () + 1e-10)
    ) / 3, 6) AS overall_score
    FROM accuracy
)
SELECT *, row_number() OVER (ORDER BY overall_score DESC NULLS LAST, model_name)::INT AS model_rank FROM scored
