SELECT
    run,
    table_name,
    received AS source_records,
    received - kept AS cleaned_records,
    CASE WHEN received = 0 THEN 0 ELSE known END AS existing_records,
    added AS new_records,
    held + added AS bronze_records,
    CASE WHEN received = 0 THEN 'empty_source' WHEN added = 0 THEN 'up_to_date' ELSE 'success' END AS status
FROM (
    SELECT 1, table_name, received, kept, 0, 0, kept FROM first_load
    UNION ALL SELECT 2, table_name, received, kept, keys, kept, 0 FROM first_load WHERE table_name <> 'orders'
    UNION ALL SELECT
        2, table_name,
        (SELECT count(*) FROM recent_orders),
        (SELECT count(*) FROM parsed_orders WHERE export = 2 AND is_clean),
        keys, kept,
        (SELECT count(*) FROM new_records)
        FROM first_load WHERE table_name = 'orders'
) AS loads (run, table_name, received, kept, known, held, added)
