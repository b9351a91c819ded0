WITH filled AS (
    SELECT feature, delayed_time, round(coalesce(value, 0), 6) AS value FROM feature_values
), ordered AS (
    SELECT feature, list(value ORDER BY value) AS sorted, count(DISTINCT value) <= 10 AS is_discrete
    FROM filled
    GROUP BY feature
), cuts AS (
    SELECT feature, is_discrete, [sorted[ceil(k * len(sorted) / 10)::BIGINT] FOR k IN range(1, 10)] AS cuts FROM ordered
), cells AS (
    SELECT feature, bin, delayed_time, count(*) / sum(count(*)) OVER (PARTITION BY feature) AS share
    FROM (
        SELECT *, if(is_discrete, value, len([cut FOR cut IN cuts IF cut < value])) AS bin
        FROM filled JOIN cuts USING (feature)
    )
    GROUP BY feature, bin, delayed_time
)
SELECT feature, count(DISTINCT bin)::INT AS bin_count, sum(share * ln(share / (of_bin * of_class))) AS mi_score
FROM (
    SELECT
        *,
        sum(share) OVER (PARTITION BY feature, bin) AS of_bin,
        sum(share) OVER (PARTITION BY feature, delayed_time) AS of_class
    FROM cells
)
GROUP BY feature
