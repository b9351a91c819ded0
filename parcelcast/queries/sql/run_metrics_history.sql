WITH readable AS (
    SELECT
        file_path,
        try_strptime(regexp_extract(file_path, '(?:^|/)model_metrics_(\d{8}_\d{6})\.json$', 1), '%Y%m%d_%H%M%S')
            AS run_time,
        CASE WHEN json_valid(file_text) THEN file_text END::JSON AS content
    FROM metric_files
), members AS (
    SELECT file_path, run_time, member.key AS model_name, [
        CASE WHEN json_type(found) IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN nullif(found::DOUBLE, 'NaN'::DOUBLE) END
        FOR found IN json_extract(
            member.value, ['$.train.mae', '$.train.rmse', '$.train.r2', '$.test.mae', '$.test.rmse', '$.test.r2']
        )
    ] AS scores
    FROM readable, json_each(content) AS member
    WHERE run_time IS NOT NULL AND json_type(content) = 'OBJECT' AND member.type = 'OBJECT'
)
SELECT
    file_path, model_name, run_time,
    scores[1] AS mae_train, scores[2] AS rmse_train, scores[3] AS r2_train,
    scores[4] AS mae_test, scores[5] AS rmse_test, scores[6] AS r2_test
FROM members
