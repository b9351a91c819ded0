"""Delivery analytics for online marketplaces on Apache Spark: medallion ETL, delay models and SLA reports."""

__version__ = "0.1.0"
