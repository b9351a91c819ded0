"""Running totals and trailing windows over sequences too large for a single task.

A plain window function sends all rows of a key to one task. Here the rows are range-partitioned by the
sort order into blocks of similar size, so a hot key spans many blocks. Windows run within each block, and
only a small summary is carried across block boundaries. The results are exact.

In every function, `order` should uniquely order the rows within a key, and `key=None` treats all rows as one
sequence. A row with a null key belongs to no sequence and gets null results.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import cache
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelcast.functions.numeric import stddev_from_sums, zero_if_null
from parcelcast.scratch import materialize

_BLOCK, _ROW, _SLOT = "_block", "_row", "_slot"
# Constant key used to treat all rows as a single sequence.
_GLOBAL_KEY_COL = "_all"
_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
# `monotonically_increasing_id` stores the row number within a partition in its lower 33 bits.
_ROWS_PER_PARTITION = 1 << 33


@dataclass(frozen=True)
class TrailingWindow:
    """Output column spec for a statistic over a key's last `length` values, which must be whole numbers."""

    name: str
    key: str | None
    statistic: Literal["mean", "std", "max"]
    length: int

    def from_sums(self, count: Column, total: Column, sum_squares: Column) -> Column:
        return (
            F.try_divide(total, count)
            if self.statistic == "mean"
            else stddev_from_sums(count, total, sum_squares)
        )


class _SortedBlocks:
    """Rows range-partitioned into sorted blocks, with a zero-based row index within each block.

    The blocks are materialized because range boundaries are sampled and must be the same in every pass.
    """

    def __init__(self, df: DataFrame, key: str | None, order: Sequence[Column | str]):
        sort_cols = [key, *order] if key else list(order)
        index_cols = {
            _BLOCK: F.spark_partition_id(),
            _ROW: F.monotonically_increasing_id() % _ROWS_PER_PARTITION,
        }
        blocks_df = (
            df.repartitionByRange(*sort_cols)
            .sortWithinPartitions(*sort_cols)
            .withColumns(index_cols | {_GLOBAL_KEY_COL: F.lit(0)})
        )
        self.sorted_by_key = key is not None
        self.rows = materialize(blocks_df)
        self.count = len(self.rows.inputFiles())

    def crossing(self, key: str) -> DataFrame:
        """Return rows whose key may continue in a later block. When sorted by key, that is one key per block."""
        if not self.sorted_by_key:
            return self.rows.dropna(subset=key)
        boundary_keys_df = self.rows.filter(
            (F.col(_ROW) == 0) & (F.col(_BLOCK) > 0)
        ).select(key)
        return self.rows.join(F.broadcast(boundary_keys_df), key, "left_semi")

    def with_carried(
        self, columns: Mapping[str, Column], carryover_dfs: Iterable[DataFrame]
    ) -> DataFrame:
        """Add `columns`, union the carryover rows (which have negative row indexes) and repartition by block."""
        df = self.rows.withColumns(dict(columns))
        if self.count < 2:
            return df.repartition(_BLOCK)
        for carryover_df in carryover_dfs:
            df = df.unionByName(carryover_df, allowMissingColumns=True)
        return df.repartitionById(self.count, _BLOCK)


def with_running_totals(
    df: DataFrame,
    key: str | None,
    order: Sequence[Column | str],
    totals: Mapping[str, Column],
) -> DataFrame:
    """Add the sum of each named expression over the key's preceding rows, or 0 if there are none."""
    blocks, key = _SortedBlocks(df, key, order), key or _GLOBAL_KEY_COL
    block_totals_df = (
        blocks.crossing(key)
        .groupBy(key, _BLOCK)
        .agg(*(F.sum(totals[name]).alias(name) for name in totals))
    )
    preceding_blocks = (
        Window.partitionBy(key).orderBy(_BLOCK).rowsBetween(*_PRECEDING_FRAME)
    )
    carryover_cols = {name: F.sum(name).over(preceding_blocks) for name in totals} | {
        _ROW: F.lit(-1)
    }
    combined_df = blocks.with_carried(
        totals, [block_totals_df.withColumns(carryover_cols)]
    )

    preceding_rows = (
        Window.partitionBy(key, _BLOCK).orderBy(_ROW).rowsBetween(*_PRECEDING_FRAME)
    )
    running_totals = {
        name: F.when(F.isnotnull(key), zero_if_null(F.sum(name).over(preceding_rows)))
        for name in totals
    }
    return (
        combined_df.withColumns(running_totals)
        .filter(F.col(_ROW) >= 0)
        .select(*df.columns, *totals)
    )


def with_row_index(
    df: DataFrame, key: str | None, order: Sequence[Column | str], index_col: str
) -> DataFrame:
    """Add a zero-based row index within each key."""
    return with_running_totals(df, key, order, {index_col: F.lit(1)})


def _get_block_lookback(
    blocks: _SortedBlocks, key: str, value_col: str, lookback: int
) -> DataFrame:
    """Return up to `lookback` preceding non-null values from earlier blocks for each key in each block."""
    recency_window = Window.partitionBy(key, _BLOCK).orderBy(
        F.isnull(value_col), F.desc(_ROW)
    )
    tails_df = (
        blocks.crossing(key)
        .select(
            key,
            _BLOCK,
            _ROW,
            value_col,
            F.row_number().over(recency_window).alias("_age"),
        )
        .filter(F.col("_age") <= lookback)
    )
    key_window = Window.partitionBy(key).orderBy(_BLOCK, _ROW)
    indexed_df = tails_df.withColumns(
        {
            _SLOT: F.count(value_col).over(key_window.rowsBetween(*_PRECEDING_FRAME)),
            "_previous": F.lag(_BLOCK).over(key_window),
        }
    )
    lookback_window = Window.partitionBy(key).orderBy(_SLOT).rangeBetween(-lookback, -1)
    non_null_entry = F.when(
        F.isnotnull(value_col), F.struct(F.col(_SLOT).alias("_at"), value_col)
    )
    return (
        indexed_df.withColumn(
            "_values", F.collect_list(non_null_entry).over(lookback_window)
        )
        .filter(F.col("_previous") != F.col(_BLOCK))
        .select(key, _BLOCK, _SLOT, F.inline("_values"))
        .select(key, _BLOCK, (F.col("_at") - F.col(_SLOT)).alias(_ROW), value_col)
    )


def _with_windows_in_blocks(
    df: DataFrame, key: str, value: Column, windows: Sequence[TrailingWindow]
) -> DataFrame:
    """Add trailing statistics within each block. `_SLOT` counts only non-null values, so frames over it skip nulls."""
    block_window = Window.partitionBy(key, _BLOCK)
    indexed_df = df.withColumn(
        _SLOT,
        F.count(value).over(block_window.orderBy(_ROW).rowsBetween(*_PRECEDING_FRAME)),
    )
    slot_window = block_window.orderBy(_SLOT)
    has_key = F.isnotnull(key)

    @cache
    def get_prefix_sums(offset: int) -> list[Column]:
        frame = slot_window.rangeBetween(Window.unboundedPreceding, -offset)
        return [
            zero_if_null(F.sum(term).over(frame)) for term in (value, value * value)
        ]

    def build_statistic(window: TrailingWindow) -> Column:
        if window.statistic == "max":
            return (
                F.max(value)
                .over(slot_window.rangeBetween(-window.length, -1))
                .cast("double")
            )
        # Spark recomputes a sliding frame for every row; subtracting prefix sums is O(1) per row.
        sums = (
            end_sum - start_sum
            for end_sum, start_sum in zip(
                get_prefix_sums(1), get_prefix_sums(window.length + 1)
            )
        )
        return window.from_sums(F.least(_SLOT, F.lit(window.length)), *sums)

    return indexed_df.withColumns(
        {window.name: F.when(has_key, build_statistic(window)) for window in windows}
    )


def with_trailing_stats(
    df: DataFrame,
    order: Sequence[Column | str],
    value_col: str,
    windows: Sequence[TrailingWindow],
) -> DataFrame:
    """Add trailing statistics over preceding values. Rows with a null value get results but do not contribute.

    Windows over different keys share one set of blocks, and therefore one shuffle. Each block then needs lookback
    rows for every key it contains, so combine low-cardinality keys and use a separate call per high-cardinality key.
    """
    windows_by_key = {}
    for window in windows:
        windows_by_key.setdefault(window.key or _GLOBAL_KEY_COL, []).append(window)
    blocks = _SortedBlocks(
        df, windows[0].key if len(windows_by_key) == 1 else None, order
    )
    # Copy the value column per key so that one key's lookback rows do not leak into another key's windows.
    value_cols = {key: f"_value_by_{key}" for key in windows_by_key}
    lookback_dfs = (
        _get_block_lookback(
            blocks, key, value_col, max(window.length for window in key_windows)
        ).withColumnRenamed(value_col, value_cols[key])
        for key, key_windows in windows_by_key.items()
    )
    result_df = blocks.with_carried(
        dict.fromkeys(value_cols.values(), F.col(value_col)), lookback_dfs
    )
    for key, key_windows in windows_by_key.items():
        result_df = _with_windows_in_blocks(
            result_df, key, F.col(value_cols[key]), key_windows
        )
    return result_df.filter(F.col(_ROW) >= 0).select(
        *df.columns, *(window.name for window in windows)
    )


def last_n_per_key(
    df: DataFrame, key: str | None, order: Sequence[str], n: int
) -> DataFrame:
    """Return the last `n` rows per key, with a `recency` rank where 1 is the latest.

    Spark applies the limit in every map task first, so a hot key shuffles only `n` rows per task.
    """
    newest_first = [F.desc(name) for name in order]
    if key:
        df = df.filter(F.col(key).isNotNull())
        window = Window.partitionBy(key).orderBy(*newest_first)
    else:
        df = df.orderBy(*newest_first).limit(n)
        window = Window.orderBy(*newest_first)
    return df.withColumn("recency", F.row_number().over(window)).filter(
        F.col("recency") <= n
    )


def compute_latest_trailing_stats(
    df: DataFrame,
    order: Sequence[str],
    value_col: str,
    windows: Sequence[TrailingWindow],
) -> DataFrame:
    """Return the statistics `with_trailing_stats` would give each key's next row. All windows must share a key."""
    (key,) = {window.key for window in windows}
    latest_df = last_n_per_key(
        df.filter(F.col(value_col).isNotNull()),
        key,
        order,
        max(window.length for window in windows),
    )

    def build_statistic(window: TrailingWindow) -> Column:
        window_value = F.when(F.col("recency") <= window.length, F.col(value_col))
        if window.statistic == "max":
            return F.max(window_value).cast("double")
        return window.from_sums(
            F.count(window_value),
            F.sum(window_value),
            F.sum(window_value * window_value),
        )

    return latest_df.groupBy([key] if key else []).agg(
        *(build_statistic(window).alias(window.name) for window in windows)
    )
