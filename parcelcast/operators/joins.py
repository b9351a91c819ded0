"""Skew-tolerant joins. None uses a broadcast hint: Spark picks the join strategy from measured sizes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _reset_output_partitioning(table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the same rows, hiding any existing partitioning by `keys` from the planner.

    Adaptive query execution (AQE) splits a skewed join key only if no other operator shares the join's
    partitioning. Grouping by the key just before or after the join would disable that optimization.
    """
    return table.withColumns(
        {key: F.when(F.col(key).isNotNull(), F.col(key)) for key in keys}
    )


def _distinct_keys(table: DataFrame, keys: Sequence[str]) -> DataFrame:
    return _reset_output_partitioning(table.select(*keys).distinct(), keys)


def lookup(rows: DataFrame, table: DataFrame, *keys: str) -> DataFrame:
    """Left join `table`, which must have one row per key. Its columns are null for unmatched rows."""
    return rows.join(_reset_output_partitioning(table, keys), list(keys), "left")


def matching(table: DataFrame, batch: DataFrame, *keys: str) -> DataFrame:
    """Filter a large table to the join keys present in a materialized or cached batch.

    Outer and anti joins would shuffle the whole table regardless of batch size. A semi join lets Spark
    filter the table during the scan instead, so use this to prefilter a table before joining a batch to it.
    """
    return _reset_output_partitioning(
        table.join(_distinct_keys(batch, keys), list(keys), "left_semi"), keys
    )


def _filter_by_keys(rows: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    renamed_keys_df = keys.toDF(*(f"known_{name}" for name in keys.columns))
    return rows.join(
        renamed_keys_df,
        [F.col(name).eqNullSafe(F.col(f"known_{name}")) for name in keys.columns],
        how,
    )


def semi_join_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return rows with a null-safe match in a table of distinct keys, preserving duplicate rows."""
    return _filter_by_keys(rows, keys, "left_semi")


def anti_join_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return rows with no null-safe match in a table of distinct keys, preserving duplicate rows."""
    return _filter_by_keys(rows, keys, "left_anti")


def unseen(rows: DataFrame, stored: DataFrame, *keys: str) -> DataFrame:
    """Return rows whose key is not in `stored`, which may contain any number of duplicate keys."""
    return anti_join_keys(rows, _distinct_keys(stored, keys))
