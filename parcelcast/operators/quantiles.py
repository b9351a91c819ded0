"""Exact order statistics and quantiles for columns of any size.

Spark's `percentile` collects every distinct value of a column in one task. Here each scan counts the values
in a bounded number of buckets, and the next scan refines only the buckets that contain a target rank.
The raw values are never sorted or shuffled. Two scans usually suffice for a million rows and five for
trillions, so pass a DataFrame that is cheap to rescan.
"""

from collections import defaultdict
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from parcelcast.functions.numeric import zero_if_null
from parcelcast.operators.reshape import (
    MEASURE_COL,
    VALUE_COL,
    Measures,
    create_small_dataframe,
    unpivot_measures,
)

BUCKETS_PER_SCAN = 1 << 19
_BUCKETS_PER_OCTAVE = 16
# Exceeds the magnitude of the smallest double's binary exponent, so shifted exponents are always positive.
_EXPONENT_OFFSET = 1100

# Maps the value count to the zero-based target ranks.
RankSelector = Callable[[Column], Sequence[Column]]


class OrderStatistics(NamedTuple):
    """A measure's value count and its values at the target ranks (empty if the count is 0)."""

    value_count: int
    values: list[float]


class _Search(NamedTuple):
    """Search state: the target is at `rank` within [`low`, `high`], and `held` is the value count in that range."""

    measure: str
    low: float
    high: float
    held: int
    rank: int

    @classmethod
    def within(cls, measure: str, bucket: Row) -> "_Search":
        return cls(
            measure, bucket.low, bucket.high, bucket.held, bucket.rank - bucket.below
        )

    @property
    def is_settled(self) -> bool:
        return self.low == self.high or self.rank in (0, self.held - 1)

    @property
    def value(self) -> float:
        return self.high if self.rank else self.low


def _compute_bucket_stats(
    values_df: DataFrame, group_cols: Sequence[str], bucket_expr: Column
) -> DataFrame:
    """Return each non-empty bucket's min, max and count, plus the count of smaller values in its group."""
    buckets_df = values_df.groupBy(*group_cols, bucket_expr.alias("bucket")).agg(
        F.min(VALUE_COL).alias("low"),
        F.max(VALUE_COL).alias("high"),
        F.count("*").alias("held"),
    )
    return buckets_df.withColumn(
        "below",
        F.sum("held").over(Window.partitionBy(*group_cols).orderBy("low"))
        - F.col("held"),
    )


def _collect_rank_buckets(buckets_df: DataFrame, ranks: Column) -> list[Row]:
    candidates_df = buckets_df.select(
        "*", F.posexplode(ranks).alias("position", "rank")
    )
    return candidates_df.filter("rank >= below AND rank < below + held").collect()


def _scan_log_buckets(values_df: DataFrame, rank_selector: RankSelector) -> list[Row]:
    """Locate the target ranks using logarithmic buckets, which need no known range and are robust to outliers."""
    magnitude = F.rint(
        (F.log2(F.abs(VALUE_COL)) + _EXPONENT_OFFSET) * _BUCKETS_PER_OCTAVE
    )
    buckets_df = _compute_bucket_stats(
        values_df, [MEASURE_COL], zero_if_null(F.signum(VALUE_COL) * magnitude)
    )
    with_totals_df = buckets_df.withColumn(
        "total", F.sum("held").over(Window.partitionBy(MEASURE_COL))
    )
    return _collect_rank_buckets(
        with_totals_df, F.array(*rank_selector(F.col("total")))
    )


def _refine_search_ranges(
    df: DataFrame, measures: Measures, searches: set[_Search], buckets: int
) -> dict[_Search, _Search]:
    """Rescan the unresolved measures once, narrowing each search range with equal-width buckets."""
    searches_by_range = defaultdict(list)
    for search in sorted(searches):
        searches_by_range[search.measure, search.low, search.high].append(search)
    search_groups = list(searches_by_range.values())
    names = sorted({search.measure for search in searches})
    bounds_df = create_small_dataframe(
        df.sparkSession,
        [
            (
                range_index,
                names.index(name),
                low,
                high,
                [search.rank for search in search_groups[range_index]],
            )
            for range_index, (name, low, high) in enumerate(searches_by_range)
        ],
        f"span int, {MEASURE_COL} int, start double, stop double, ranks array<long>",
    )
    value = F.col(VALUE_COL)
    start = F.col("start")
    stop = F.col("stop")
    values_df = unpivot_measures(df, {name: measures[name] for name in names})
    in_range_df = values_df.join(F.broadcast(bounds_df), MEASURE_COL).filter(
        value.between(start, stop)
    )
    bucket_expr = F.rint(
        (value - start) / (stop - start) * max(2, buckets // len(search_groups))
    )
    rank_buckets = _collect_rank_buckets(
        _compute_bucket_stats(in_range_df, [MEASURE_COL, "span", "ranks"], bucket_expr),
        F.col("ranks"),
    )
    return {
        search_groups[row.span][row.position]: _Search.within(
            names[row[MEASURE_COL]], row
        )
        for row in rank_buckets
    }


def compute_order_statistics(
    df: DataFrame,
    measures: Measures,
    rank_selector: RankSelector,
    buckets: int = BUCKETS_PER_SCAN,
) -> dict[str, OrderStatistics]:
    """Return each measure's order statistics at the target ranks, ignoring nulls and NaNs."""
    names, counts, searches = (
        list(measures),
        dict.fromkeys(measures, 0),
        {name: [] for name in measures},
    )
    for row in sorted(
        _scan_log_buckets(unpivot_measures(df, measures), rank_selector),
        key=lambda row: row.position,
    ):
        name = names[row[MEASURE_COL]]
        counts[name] = row.total
        searches[name].append(_Search.within(name, row))
    while unresolved := {
        search for name in names for search in searches[name] if not search.is_settled
    }:
        refined = _refine_search_ranges(df, measures, unresolved, buckets)
        searches = {
            name: [refined.get(search, search) for search in searches[name]]
            for name in names
        }
    return {
        name: OrderStatistics(counts[name], [search.value for search in searches[name]])
        for name in names
    }


def exact_quantiles(
    df: DataFrame, measures: Measures, probabilities: Sequence[float]
) -> dict[str, list[float | None]]:
    """Return linearly interpolated quantiles per measure. Each is None if the measure has no values."""

    def get_bounding_ranks(count: Column) -> list[Column]:
        return [
            round_fn((count - 1) * float(probability))
            for probability in probabilities
            for round_fn in (F.floor, F.ceil)
        ]

    def interpolate(count: int, values: list[float]) -> list[float | None]:
        if not count:
            return [None] * len(probabilities)
        return [
            (
                lower
                if lower == upper
                else lower + (upper - lower) * (probability * (count - 1) % 1)
            )
            for probability, lower, upper in zip(
                probabilities, values[::2], values[1::2], strict=True
            )
        ]

    return {
        name: interpolate(*stats)
        for name, stats in compute_order_statistics(
            df, measures, get_bounding_ranks
        ).items()
    }


def exact_quantile(df: DataFrame, value: Column, probability: float) -> float | None:
    return exact_quantiles(df, {VALUE_COL: value}, [probability])[VALUE_COL][0]


def quantile_literals(
    df: DataFrame, measures: Measures, probability: float
) -> dict[str, Column]:
    """Return one quantile per measure as a literal column, for use as a threshold or in a summary row."""
    quantiles = exact_quantiles(df, measures, [probability])
    return {name: F.lit(value).cast("double") for name, (value,) in quantiles.items()}
