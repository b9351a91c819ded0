"""Business, SLA and forecast quality reports, returned as DataFrames."""
