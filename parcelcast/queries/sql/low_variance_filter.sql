SELECT feature, count(value) AS value_count, stddev_samp(value) AS std_dev, coalesce(std_dev >= 0.01, true) AS kept
FROM (
    SELECT feature, value FROM feature_values
    UNION ALL
    SELECT indicator, if(level_index IS NULL, 0, 1)
    FROM (SELECT order_id, indicator FROM master_orders, (SELECT DISTINCT indicator FROM one_hot_encoding))
    LEFT JOIN one_hot_encoding USING (order_id, indicator)
)
GROUP BY feature
