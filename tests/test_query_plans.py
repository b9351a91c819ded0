"""Test physical plan properties that determine job scalability."""

import re
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelcast import scratch
from parcelcast.features import matrix
from parcelcast.operators import reshape
from parcelcast.operators.joins import lookup, matching, unseen
from parcelcast.queries import inputs, reports
from parcelcast.session import run_concurrently, apply_runtime_settings
from parcelcast.sources.exports import read_csv, read_export, write_csv
from parcelcast.sources.schemas import TABLES
from parcelcast.warehouse.master import (
    ORDER_JOIN_KEYS,
    denormalize_order_items,
    build_master_table,
)
from tests.support import assert_same_rows, to_pandas_df


def executed_plan(df: DataFrame) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_uses_predicate_pushdown_and_column_pruning(
    spark, configure, sample_dir
):
    configure({"spark.sql.maxMetadataStringLength": 1000})
    plan = executed_plan(reports.kpis_by_price(spark, sample_dir))
    assert "EqualTo(order_status,delivered)" in plan
    assert "struct<order_id:string,order_item_id:bigint,price:double>" in re.findall(
        r"ReadSchema: (\S+)", plan
    )


def test_outliers_are_dropped_before_the_first_shuffle(spark, odd_dir):
    plan = inputs.master(spark, odd_dir)._jdf.queryExecution().executedPlan().toString()
    post_shuffle, pre_shuffle = plan.rsplit("Exchange", 1)
    assert "<= 12" in pre_shuffle and "Filter" not in post_shuffle


@pytest.mark.parametrize("join", [lookup, matching, unseen])
def test_joins_split_skewed_partitions(spark, configure, join):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        }
    )
    skewed_df = spark.range(40_000).withColumn(
        "key", F.when(F.col("id") % 10 > 0, 0).otherwise(F.col("id") % 970)
    )
    key_counts_df = spark.range(1000).groupBy((F.col("id") % 500).alias("key")).count()
    assert "skew=true" in executed_plan(
        join(skewed_df, key_counts_df, "key").agg(F.sum("id"), F.max(F.hash("*")))
    )


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get(scratch.CHECKPOINT_DIR_KEY)
    materialized_df = scratch.materialize(spark.range(5))
    assert materialized_df.count() == 5
    assert all(checkpoint_dir in path for path in materialized_df.inputFiles())


def test_spark_context_checkpoint_dir_takes_precedence_over_local_fallback():
    def make_stub_session(master: str, checkpoint_dir: str | None):
        return SimpleNamespace(
            conf={},
            sparkContext=SimpleNamespace(
                master=master, getCheckpointDir=lambda: checkpoint_dir
            ),
        )

    assert (
        scratch.get_checkpoint_dir(make_stub_session("local[2]", "hdfs:///checkpoints"))
        == "hdfs:///checkpoints"
    )
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_DIR_KEY):
        scratch.get_checkpoint_dir(make_stub_session("yarn", None))


def test_release_deletes_only_materialized_tables(spark, tmp_path):
    spark.range(3).write.parquet(f"{tmp_path}/given")
    source_df = spark.read.parquet(f"{tmp_path}/given")
    materialized_df = scratch.materialize(source_df)
    table_dir = Path(urlparse(materialized_df.inputFiles()[0]).path).parent
    scratch.release(source_df, materialized_df.select("id"))
    assert table_dir.exists() and source_df.count() == 3
    scratch.release(materialized_df)
    assert not table_dir.exists()


def test_collect_summary_enforces_row_limit(spark, monkeypatch):
    monkeypatch.setattr(reshape, "SUMMARY_ROW_LIMIT", 10)
    assert len(reshape.collect_summary(spark.range(10))) == 10
    with pytest.raises(ValueError, match="at most 10 rows"):
        reshape.collect_summary(spark.range(11))


def test_run_concurrently_preserves_order_and_propagates_exceptions(spark):
    assert run_concurrently(spark, spark.range(7).count, lambda: 1) == [7, 1]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(7).count, lambda: 1 / 0)


def test_runtime_settings_preserve_session_overrides(spark, configure):
    configure({"spark.sql.codegen.hugeMethodLimit": 12345})
    assert (
        apply_runtime_settings(spark).conf.get("spark.sql.codegen.hugeMethodLimit")
        == "12345"
    )
    assert spark.conf.get("spark.sql.adaptive.forceOptimizeSkewedJoin") == "true"


def test_builtin_job_applies_runtime_settings_to_provided_session(spark, odd_dir):
    new_session = spark.newSession()
    config_key = "spark.sql.adaptive.forceOptimizeSkewedJoin"
    assert new_session.conf.get(config_key) == "false"
    reports.kpis_by_state(new_session, odd_dir)
    assert new_session.conf.get(config_key) == "true"


def test_denormalized_tables_produce_same_master_table(spark, odd_dir):
    tables = inputs.load_cleaned_tables(spark, odd_dir, *TABLES)
    denormalized = denormalize_order_items(tables)
    assert denormalized.keys() == ORDER_JOIN_KEYS.keys()
    assert_same_rows(
        to_pandas_df(build_master_table(denormalized | {"orders": tables["orders"]})),
        to_pandas_df(build_master_table(tables)),
    )


def test_stored_tables_use_zstd_compression(spark, tmp_path):
    df = spark.range(5).coalesce(1)
    layer = inputs.open_lake(spark, str(tmp_path)).silver
    for stored_df in (scratch.materialize(df), layer.replace("numbers", df)):
        (path,) = stored_df.inputFiles()
        assert (
            pq.read_metadata(urlparse(path).path).row_group(0).column(0).compression
            == "ZSTD"
        )


def test_bucketed_table_preserves_null_and_duplicate_keys_and_is_removed_on_release(
    spark,
):
    initial_tables = spark.catalog.listTables()
    bucketed_df = scratch.materialize_bucketed(
        spark.range(6).selectExpr("nullif(id % 3, 0) AS key"), "key"
    )
    assert dict(bucketed_df.groupBy("key").count().collect()) == {None: 2, 1: 2, 2: 2}
    table_dir = Path(urlparse(bucketed_df.inputFiles()[0]).path).parent
    scratch.release(bucketed_df)
    assert spark.catalog.listTables() == initial_tables and not table_dir.exists()


def test_compressed_csv_export_matches_uncompressed(spark, odd_dir, tmp_path):
    reviews_df = read_export(spark, odd_dir, "order_reviews")
    write_csv(reviews_df, f"{tmp_path}/reviews", compressed=True)
    assert {path.suffix for path in tmp_path.glob("reviews/part-*")} == {".gz"}
    write_csv(reviews_df, f"{tmp_path}/plain")
    assert_same_rows(
        *(
            to_pandas_df(read_csv(spark, f"{tmp_path}/{name}", reviews_df.schema))
            for name in ("reviews", "plain")
        )
    )


def count_shuffles_with_columns(df: DataFrame, *columns: str) -> int:
    """Count the shuffles in the initial plan that include all the given columns."""

    def count_exchanges(node) -> int:
        is_match = node.nodeName() == "Exchange" and set(columns) <= set(
            node.schema().fieldNames()
        )
        return is_match + sum(
            count_exchanges(node.children().apply(index))
            for index in range(node.children().size())
        )

    return count_exchanges(df._jdf.queryExecution().executedPlan().initialPlan())


def test_geocoded_orders_are_shuffled_once_without_auto_broadcast(
    spark, configure, odd_dir
):
    model_inputs = inputs.materialize_model_inputs(spark, odd_dir)
    features_df = matrix.with_features(
        model_inputs, features=["seller_avg_delay", "seller_delay_rolling_7d"]
    )
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    assert count_shuffles_with_columns(features_df, "payment_value") == 1
    expected_df = matrix.with_features(model_inputs, features=["seller_avg_delay"])
    assert_same_rows(
        to_pandas_df(features_df.select(expected_df.columns)), to_pandas_df(expected_df)
    )


def test_geocoded_master_does_not_shuffle_items_and_payments_by_customer(
    spark, configure, odd_dir, monkeypatch
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    monkeypatch.setattr(matrix, "locate", lambda df, _: df)
    tables = inputs.load_cleaned_tables(spark, odd_dir, *matrix.MODEL_TABLES)
    master_df = matrix.build_geocoded_master(tables)
    assert (
        count_shuffles_with_columns(
            master_df.drop("customer_id"), "customer_id", "price", "payment_value"
        )
        == 0
    )
    assert_same_rows(to_pandas_df(master_df), to_pandas_df(build_master_table(tables)))
