"""One-hot encoding. Levels are indexed in code point order, and the first is dropped as the reference level."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelcast.columns import CATEGORY, ORDER_ID
from parcelcast.functions.numeric import zero_if_null
from parcelcast.operators.reshape import collect_summary, create_small_dataframe

ALWAYS_ENCODED = (
    "order_status",
    CATEGORY,
    "payment_type",
    "customer_state",
    "seller_state",
)
ENCODED_IF_LOW_CARDINALITY = ("customer_city", "seller_city")
CATEGORICAL = (*ALWAYS_ENCODED, *ENCODED_IF_LOW_CARDINALITY)
CARDINALITY_THRESHOLD = 50

# The sorted distinct values of each encoded column.
Levels = Mapping[str, Sequence[str]]


def _unpivot_levels(df: DataFrame, columns: Sequence[str], *id_cols: str) -> DataFrame:
    return df.unpivot(list(id_cols), list(columns), "source_column", "level").dropna(
        subset="level"
    )


def fit_levels(
    df: DataFrame, max_cardinality: int = CARDINALITY_THRESHOLD
) -> dict[str, list[str]]:
    """Collect each categorical column's levels. City columns are counted first and skipped above `max_cardinality`."""
    cardinalities = (
        _unpivot_levels(df, ENCODED_IF_LOW_CARDINALITY)
        .groupBy("source_column")
        .agg(F.count_distinct("level"))
    )
    high_cardinality_cols = {
        column for column, count in cardinalities.collect() if count > max_cardinality
    }
    levels = {
        column: [] for column in CATEGORICAL if column not in high_cardinality_cols
    }
    for column, level in sorted(
        collect_summary(_unpivot_levels(df, list(levels)).distinct())
    ):
        levels[column].append(level)
    return levels


def _indicator_specs(levels: Levels) -> list[tuple[str, str, str, int]]:
    """Return (column, level, indicator name, level index) for each indicator."""
    return [
        (column, level, f"{column}_{level}", level_index)
        for column, values in levels.items()
        for level_index, level in enumerate(values[1:], start=1)
    ]


def indicator_names(levels: Levels) -> list[str]:
    return [name for _, _, name, _ in _indicator_specs(levels)]


def one_hot_encode(levels: Levels) -> dict[str, Column]:
    """Return a 0/1 expression for each indicator. Null and unseen values encode as all zeros."""
    return {
        name: F.col(column).eqNullSafe(level).cast("double")
        for column, level, name, _ in _indicator_specs(levels)
    }


def _indicator_array(column: str, encoded_levels: Sequence[str]) -> Column:
    """Build a one-hot array by slicing a zero-padded 1 into the level's position. Unmatched values give all zeros."""
    zeros = F.array_repeat(F.lit(0.0), len(encoded_levels))
    position = zero_if_null(
        F.array_position(F.lit(list(encoded_levels)), F.col(column))
    ).cast("int")
    return F.slice(
        F.concat(zeros, F.lit([1.0]), zeros),
        len(encoded_levels) + 2 - position,
        len(encoded_levels),
    )


def indicator_arrays(levels: Levels) -> list[Column]:
    """Return the `one_hot_encode` values as an array per column, using one lookup instead of an expression per level."""
    return [
        _indicator_array(column, values[1:])
        for column, values in levels.items()
        if len(values) > 1
    ]


def sparse_indicator_rows(df: DataFrame, levels: Levels) -> DataFrame:
    """Return the encoding in sparse format, with one row per order and active indicator."""
    lookup_df = create_small_dataframe(
        df.sparkSession,
        _indicator_specs(levels),
        "source_column string, level string, indicator string, level_index int",
    )
    matched_df = _unpivot_levels(df, list(levels), ORDER_ID).join(
        F.broadcast(lookup_df), ["source_column", "level"]
    )
    return matched_df.select(ORDER_ID, "source_column", "indicator", "level_index")
