SELECT
    population,
    count(order_id) AS row_count,
    count(order_id) - count(delayed_time) AS null_count,
    avg(delayed_time) AS mean_delay,
    stddev_samp(delayed_time) AS std_delay,
    min(delayed_time) AS min_delay,
    max(delayed_time) AS max_delay,
    CASE WHEN count(delayed_time) >= 3 THEN if(min_delay = max_delay, 0, skewness(delayed_time)) END AS skewness,
    quantile_cont(delayed_time, 0.25) AS p25,
    quantile_cont(delayed_time, 0.5) AS p50,
    quantile_cont(delayed_time, 0.75) AS p75,
    quantile_cont(delayed_time, 0.9) AS p90,
    quantile_cont(delayed_time, 0.95) AS p95
FROM (SELECT unnest(['master', 'untrimmed']) AS population)
LEFT JOIN delay_populations USING (population)
GROUP BY population
