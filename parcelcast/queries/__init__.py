"""Predefined jobs over a directory of Parquet exports. Each takes a SparkSession and that directory.

Jobs write any tables, models or reports under `work_dir`. If it is not set, they use a scratch directory
that exists for the lifetime of the application.
"""
