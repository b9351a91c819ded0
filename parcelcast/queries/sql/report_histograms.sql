WITH axes AS (
    SELECT
        measure,
        if(measure = 'sla_deviation_days', 60, 50) AS bins,
        min(value) - if(min(value) = max(value), 0.5, 0) AS low,
        max(value) + if(min(value) = max(value), 0.5, 0) AS high
    FROM report_measures
    WHERE measure IN ('delayed_time', 'prediction_error', 'prediction_error_abs', 'sla_deviation_days')
    GROUP BY measure
), placed AS (
    SELECT measure, least(floor((bins * (value - low)) / (high - low)), bins - 1) AS bin_index, count(*) AS held
    FROM report_measures JOIN axes USING (measure)
    GROUP BY ALL
)
SELECT
    measure,
    every_bin.bin_index,
    low + (every_bin.bin_index * (high - low)) / bins AS lower_edge,
    low + ((every_bin.bin_index + 1) * (high - low)) / bins AS upper_edge,
    coalesce(held, 0) AS value_count
FROM (SELECT *, unnest(range(bins))::INT AS bin_index FROM axes) AS every_bin
LEFT JOIN placed USING (measure, bin_index)
