WITH quartiles AS (
    SELECT measure, quantile_cont(value, 0.25) AS q1, median(value) AS q2, quantile_cont(value, 0.75) AS q3
    FROM (
        VALUES ('sla_promised_days'), ('delivery_time_predicted_days'), ('delivery_time_real_days'),
            ('prediction_error_abs')
    ) AS boxes (measure)
    LEFT JOIN report_measures USING (measure)
    GROUP BY measure
), fenced AS (
    SELECT *, round(value, 6) BETWEEN round(q1 - 1.5 * (q3 - q1), 6) AND round(q3 + 1.5 * (q3 - q1), 6) AS inside
    FROM quartiles
    LEFT JOIN report_measures USING (measure)
)
SELECT
    measure, count(value) AS value_count, avg(value) AS mean_value, q1, q2, q3,
    min(value) FILTER (inside) AS whisker_low,
    max(value) FILTER (inside) AS whisker_high,
    count(*) FILTER (NOT inside) AS outlier_count
FROM fenced
GROUP BY ALL
