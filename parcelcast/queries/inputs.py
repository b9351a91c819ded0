"""Shared input tables for the predefined jobs. Loading them configures the session to split skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from parcelcast.columns import DELAY, ORDER_ID
from parcelcast.features.matrix import (
    FEATURES,
    MODEL_TABLES,
    build_geocoded_master,
    with_features,
)
from parcelcast.plans.silver import fill_silver
from parcelcast.reports.forecasts import filter_scored_orders, with_logged_forecasts
from parcelcast.scratch import materialize, new_scratch_path
from parcelcast.session import apply_runtime_settings
from parcelcast.sources.exports import read_export
from parcelcast.sources.lake import Lake
from parcelcast.sources.outputs import RunOutput
from parcelcast.warehouse.cleaning import read_cleaned_exports
from parcelcast.warehouse.master import select_holdout_orders, build_master_table


def create_run_output(spark: SparkSession, work_dir: str | None = None) -> RunOutput:
    return RunOutput(
        spark, f"{work_dir}/output" if work_dir else new_scratch_path(spark, "output")
    )


def open_lake(spark: SparkSession, work_dir: str | None = None) -> Lake:
    return Lake.at(
        apply_runtime_settings(spark), work_dir or new_scratch_path(spark, "lake")
    )


def load_cleaned_tables(
    spark: SparkSession, data_dir: str, *tables: str
) -> dict[str, DataFrame]:
    return read_cleaned_exports(apply_runtime_settings(spark), data_dir, *tables)


def build_silver_lake(
    spark: SparkSession, data_dir: str, work_dir: str | None, *tables: str
) -> Lake:
    """Open a lake and load the given tables into its silver layer."""
    lake = open_lake(spark, work_dir)
    fill_silver(lake.silver, load_cleaned_tables(spark, data_dir, *tables))
    return lake


def load_cleaned_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return load_cleaned_tables(spark, data_dir, table)[table]


def master(spark: SparkSession, data_dir: str, *detail_tables: str) -> DataFrame:
    """Build the master orders table, joining only the tables named in `detail_tables`."""
    return build_master_table(
        load_cleaned_tables(spark, data_dir, "orders", *detail_tables)
    )


def held_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the holdout set: recent orders absent from the historical export, excluding delay outliers."""
    return select_holdout_orders(
        read_export(spark, data_dir, "recent_orders"),
        read_export(spark, data_dir, "shop_orders"),
    )


def load_master_with_forecasts(
    spark: SparkSession, data_dir: str, *detail_tables: str
) -> DataFrame:
    """Load the master orders with their latest logged forecast, if any."""
    return with_logged_forecasts(
        master(spark, data_dir, *detail_tables),
        read_export(spark, data_dir, "forecast_log"),
    )


def load_scored_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_scored_orders(load_master_with_forecasts(spark, data_dir))


def materialize_model_inputs(
    spark: SparkSession, data_dir: str, *extra_cols: str
) -> DataFrame:
    """Materialize the master orders with the model input columns and any `extra_cols`."""
    return build_geocoded_master(
        load_cleaned_tables(spark, data_dir, *MODEL_TABLES), *extra_cols
    )


def materialize_features(
    spark: SparkSession,
    data_dir: str,
    *extra_cols: str,
    features: Sequence[str] = FEATURES,
) -> DataFrame:
    """Materialize the feature matrix and any extra master columns for reuse across multiple passes."""
    features_df = with_features(
        materialize_model_inputs(spark, data_dir, *extra_cols), features=features
    )
    return materialize(features_df.select(ORDER_ID, DELAY, *features, *extra_cols))
