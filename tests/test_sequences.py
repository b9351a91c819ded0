"""Test block-partitioned windows against plain Python loops, with a hot key that spans many blocks."""

import random
import statistics
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from parcelcast.operators.sequences import (
    TrailingWindow,
    compute_latest_trailing_stats,
    with_row_index,
    with_running_totals,
    with_trailing_stats,
)
from tests.support import collect_by_key, table, values


def windows(key: str | None) -> list[TrailingWindow]:
    lengths = {"mean": 3, "std": 7, "max": 40}
    return [
        TrailingWindow(f"{key}_{statistic}", key, statistic, length)
        for statistic, length in lengths.items()
    ]


@pytest.fixture(params=[1, 5, 30], ids="{}_blocks".format)
def blocks(request, configure):
    """Set the shuffle partition count. With 30 partitions, a block has fewer rows than the longest window."""
    configure(
        {
            "spark.sql.shuffle.partitions": request.param,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )


@pytest.fixture(scope="module")
def events() -> list[tuple]:
    """Return (position, key, value) tuples with a contiguous range of null values in the middle."""
    rng = random.Random(3)
    keys = ["hot"] * 6 + ["a", "b", "z", None]
    return [
        (
            position,
            rng.choice(keys),
            (
                None
                if 200 < position < 300 or rng.random() < 0.2
                else rng.randint(-3, 400)
            ),
        )
        for position in range(500)
    ]


@pytest.fixture
def rows(spark, events):
    return table(spark, "at int, key string, x long", *reversed(events))


def expected_trailing_stats(history: list[int]) -> tuple:
    return (
        statistics.fmean(history[-3:]) if history else None,
        statistics.stdev(history[-7:]) if len(history) > 1 else None,
        max(history[-40:], default=None),
    )


@pytest.mark.parametrize(
    "keys", [["key"], [None], ["key", None]], ids=["keyed", "overall", "both"]
)
def test_trailing_windows(blocks, rows, events, keys):
    actual = collect_by_key(
        with_trailing_stats(
            rows, ["at"], "x", [window for key in keys for window in windows(key)]
        ),
        "at",
    )
    assert len(actual) == len(events)
    for key in keys:
        history_by_group = defaultdict(list)
        for position, group, x in events:
            history = history_by_group[group if key else "all"]
            assert [
                actual[position][window.name] for window in windows(key)
            ] == pytest.approx(expected_trailing_stats(history))
            if x is not None and (group or not key):
                history.append(x)


def test_running_totals(blocks, rows, events):
    actual = collect_by_key(
        with_running_totals(rows, "key", ["at"], {"total": F.col("x")}), "at"
    )
    assert len(actual) == len(events)
    totals = defaultdict(int)
    for position, group, x in events:
        assert actual[position].total == (totals[group] if group else None)
        totals[group] += x or 0


def test_global_row_index_follows_sort_order(blocks, rows, events):
    indexed_df = with_row_index(rows, None, [F.desc("at")], "position")
    assert values(indexed_df, "position", order="at") == list(
        reversed(range(len(events)))
    )


def test_hot_key_is_split_across_partitions(configure, spark):
    configure(
        {
            "spark.sql.shuffle.partitions": 16,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )
    skewed_df = spark.range(8000).withColumn("key", F.lit("hot"))
    indexed_df = with_row_index(skewed_df, "key", ["id"], "position")
    partition_stats = (
        indexed_df.groupBy(F.spark_partition_id())
        .agg(F.count("*").alias("rows"), F.max("position"))
        .collect()
    )
    assert max(partition.rows for partition in partition_stats) < 8000 / 8


def test_latest_trailing_stats_include_last_value_per_key(rows, events):
    actual = collect_by_key(
        compute_latest_trailing_stats(rows, ["at"], "x", windows("key")), "key"
    )
    assert set(actual) == {"hot", "a", "b", "z"}
    for key, row in actual.items():
        history = [x for _, group, x in events if group == key and x is not None]
        assert row[1:] == pytest.approx(expected_trailing_stats(history))


def test_trailing_stats_are_empty_for_empty_input(rows):
    assert with_trailing_stats(rows.limit(0), ["at"], "x", windows("key")).isEmpty()
