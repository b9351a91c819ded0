SELECT
    feature,
    row_number() OVER (ORDER BY round(abs(corr(value, delayed_time)), 9) DESC, feature)::INT AS feature_rank,
    corr(value, delayed_time) AS correlation,
    count(*) AS pair_count
FROM feature_values
WHERE value IS NOT NULL
GROUP BY feature
HAVING min(value) < max(value) AND min(delayed_time) < max(delayed_time)
QUALIFY feature_rank <= 10
