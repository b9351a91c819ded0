"""ETL from raw exports to the master table: cleaning rules, zip prefix centroids and data quality checks."""
