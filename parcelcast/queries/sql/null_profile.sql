SELECT
    column_name,
    null_count,
    100 * null_count / (SELECT count(*) FROM gold_features_table) AS null_pct,
    row_number() OVER (ORDER BY null_count DESC, column_name)::INT AS null_rank
FROM (
    UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM gold_features_table)
    ON COLUMNS(*) INTO NAME column_name VALUE null_count
)
WHERE null_count > 0
