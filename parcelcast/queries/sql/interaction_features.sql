WITH strongest AS (SELECT * FROM feature_values JOIN top_correlations USING (feature))
SELECT
    order_id,
    a.feature AS feature_a,
    b.feature AS feature_b,
    a.value * b.value AS product,
    if(b.value = 0, 0, a.value / b.value) AS ratio
FROM strongest AS a
JOIN strongest AS b USING (order_id)
WHERE a.feature_rank < b.feature_rank
