SELECT table_name, kept AS rows_processed, keys AS distinct_keys FROM first_load
