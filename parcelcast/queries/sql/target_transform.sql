SELECT
    population, order_id, delayed_time,
    CASE WHEN abs(skewness) > 1 THEN if(min_delay < 0, 'log1p_shift', 'log1p') ELSE 'none' END AS transform_type,
    if(transform_type = 'log1p_shift', 1 - min_delay, 0)::DOUBLE AS shift,
    CASE WHEN transform_type = 'none' THEN delayed_time ELSE ln(1 + delayed_time + shift) END AS target
FROM delay_populations
JOIN target_profile USING (population)
WHERE delayed_time IS NOT NULL
