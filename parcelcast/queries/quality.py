"""Data quality profiling and drift detection jobs."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelcast.columns import DELAY, ORDER_ID
from parcelcast.features.geography import compute_zip_centroids
from parcelcast.features.matrix import (
    FEATURES,
    MODEL_TABLES,
    BASE_FEATURES,
    with_features,
)
from parcelcast.features.order_features import order_features
from parcelcast.operators.distributions import (
    approximate_percentiles,
    describe,
    compute_distribution_drift,
)
from parcelcast.operators.joins import unseen
from parcelcast.operators.reshape import measures_from_columns
from parcelcast.queries import inputs
from parcelcast.reports.volumes import monthly_distinct_counts
from parcelcast.scratch import materialize
from parcelcast.sources.exports import read_export
from parcelcast.sources.schemas import TABLES
from parcelcast.warehouse.cleaning import clean_orders
from parcelcast.warehouse.losses import summarise_dropped_rows
from parcelcast.warehouse.master import (
    is_delay_in_range,
    build_master_table,
    order_delays,
)
from parcelcast.warehouse.quality import null_counts, orphan_counts, repeat_counts


def foreign_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orphaned rows for each foreign key between the cleaned tables."""
    return orphan_counts(inputs.load_cleaned_tables(spark, data_dir, *TABLES))


def duplicate_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate keys and exact duplicate rows in each raw export."""
    profiles = [
        repeat_counts(read_export(spark, data_dir, spec.export), spec.keys).select(
            F.lit(spec.export).alias("table_name"), "*"
        )
        for spec in TABLES.values()
    ]
    return reduce(DataFrame.union, profiles)


def dropped_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the orders, payments and products dropped by each rule between the exports and the gold layer."""
    return summarise_dropped_rows(
        *(
            read_export(spark, data_dir, name)
            for name in ("shop_orders", "order_payments", "products")
        )
    )


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the feature table columns that contain nulls by descending null count."""
    master_df = materialize(
        inputs.master(spark, data_dir, "customers", "order_items", "sellers")
    )
    tables = inputs.load_cleaned_tables(spark, data_dir, *MODEL_TABLES)
    return null_counts(
        order_features(master_df, tables, compute_zip_centroids(tables["geolocation"]))
    )


def target_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the delay distribution for the master orders and for all cleaned orders."""
    delays_df = materialize(
        order_delays(inputs.load_cleaned_table(spark, data_dir, "orders")).select(DELAY)
    )
    populations = {
        "master": F.when(is_delay_in_range(), F.col(DELAY)),
        "untrimmed": F.col(DELAY),
    }
    non_null_count = F.col("value_count")
    row_count = F.when(F.col("measure") == "master", non_null_count).otherwise(
        delays_df.count()
    )
    return describe(delays_df, populations, [25, 50, 75, 90, 95]).select(
        F.col("measure").alias("population"),
        row_count.alias("row_count"),
        (row_count - non_null_count).alias("null_count"),
        F.col("mean_value").alias("mean_delay"),
        F.col("std_dev").alias("std_delay"),
        F.col("min_value").cast("long").alias("min_delay"),
        F.col("max_value").cast("long").alias("max_delay"),
        *("skewness", "p25", "p50", "p75", "p90", "p95"),
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in the base order features and the delay between the historical and recent exports."""
    tables = inputs.load_cleaned_tables(
        spark, data_dir, "orders", "order_items", "products", "order_payments"
    )
    history_df, recent_df = (
        read_export(spark, data_dir, name) for name in ("shop_orders", "recent_orders")
    )
    recent_master_df = build_master_table(
        tables | {"orders": unseen(clean_orders(recent_df), history_df, ORDER_ID)}
    )
    drift_df = compute_distribution_drift(
        build_master_table(tables),
        recent_master_df,
        measures_from_columns([*BASE_FEATURES, DELAY]),
    )
    return drift_df.withColumnRenamed("measure", "feature")


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and upper percentiles of every feature in a single pass."""
    features_df = with_features(inputs.materialize_model_inputs(spark, data_dir))
    estimates_df = approximate_percentiles(
        features_df, measures_from_columns(FEATURES), [25, 50, 75, 90, 95]
    )
    return estimates_df.withColumnRenamed("measure", "feature")


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of customers, sellers, products and cities, per purchase month and overall."""
    return monthly_distinct_counts(
        inputs.master(spark, data_dir, "customers", "order_items")
    )
