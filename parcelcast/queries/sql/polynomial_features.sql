WITH candidates AS (
    SELECT order_id, feature, value FROM feature_values
    UNION ALL SELECT order_id, feature_a || '_x_' || feature_b, product FROM interaction_features
    UNION ALL SELECT order_id, feature_a || '_div_' || feature_b, ratio FROM interaction_features
), strongest AS (
    SELECT
        feature,
        row_number() OVER (ORDER BY round(abs(corr(value, delayed_time)), 9) DESC, feature)::INT AS feature_rank
    FROM candidates
    JOIN master_orders USING (order_id)
    WHERE value IS NOT NULL
    GROUP BY feature
    HAVING min(value) < max(value) AND min(delayed_time) < max(delayed_time)
    QUALIFY feature_rank <= 5
)
SELECT order_id, feature, feature_rank, pow(value, 2) AS squared, pow(value, 3) AS cubed
FROM candidates
JOIN strongest USING (feature)
