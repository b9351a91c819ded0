"""The overall delay record of sellers, states, categories and routes."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelcast.columns import CATEGORY, DELAY
from parcelcast.functions.numeric import stddev_from_sums
from parcelcast.operators.joins import lookup
from parcelcast.scratch import materialize
from parcelcast.session import map_concurrently


@dataclass(frozen=True)
class Grouping:
    """Orders that share `keys`, and the statistics kept of them as `<name>_<statistic>`."""

    name: str
    keys: tuple[str, ...]
    statistics: tuple[str, ...]

    @property
    def features(self) -> list[str]:
        return [f"{self.name}_{statistic}" for statistic in self.statistics]


_DELAY_STATISTICS = ("avg_delay", "std_delay", "median_delay", "order_count")

SELLER_GROUPING = Grouping(
    "seller",
    ("seller_id",),
    (*_DELAY_STATISTICS, "avg_freight", "avg_price", "delay_rate"),
)
SEGMENT_GROUPINGS = (
    Grouping("state", ("customer_state",), _DELAY_STATISTICS),
    Grouping("category", (CATEGORY,), _DELAY_STATISTICS),
    Grouping("seller_state", ("seller_state",), ("avg_delay", "std_delay")),
    Grouping(
        "route",
        ("customer_state", "seller_state"),
        ("avg_delay", "std_delay", "order_count"),
    ),
)
GROUPINGS = (SELLER_GROUPING, *SEGMENT_GROUPINGS)

_AVG_SOURCE_COLUMNS = {"avg_freight": "freight_value", "avg_price": "price"}


def _aggregate_from_delay_counts(statistic: str) -> Column:
    """A statistic as an aggregate over a group's order counts per delay."""
    delay, orders = F.col(DELAY), F.col("orders")
    count = F.sum(orders)
    match statistic:
        case "order_count":
            return count
        case "avg_delay":
            return F.sum(orders * delay) / count
        case "std_delay":
            return stddev_from_sums(
                count, F.sum(orders * delay), F.sum(orders * delay * delay)
            )
        case "median_delay":
            balance = F.col("balance")
            return (
                F.min(F.when(balance >= 0, delay)) + F.min(F.when(balance > 0, delay))
            ) / 2
        case "delay_rate":
            return F.sum(F.when(delay > 0, orders).otherwise(0)) / count
    return F.try_divide(F.sum(f"{statistic}_sum"), F.sum(f"{statistic}_count"))


def group_statistics(history: DataFrame, grouping: Grouping) -> DataFrame:
    """One row per group of master orders; a null key forms no group.

    Orders are first counted per delay. Master delays are whole days from a short range, so even the largest
    group shrinks to a handful of rows, from which the median is exact.
    """
    partial = [F.count("*").alias("orders")]
    for name, amount in _AVG_SOURCE_COLUMNS.items():
        if name in grouping.statistics:
            partial += [
                F.sum(amount).alias(f"{name}_sum"),
                F.count(amount).alias(f"{name}_count"),
            ]
    day_counts = (
        history.dropna(subset=list(grouping.keys))
        .groupBy(*grouping.keys, DELAY)
        .agg(*partial)
    )
    if "median_delay" in grouping.statistics:
        # The orders up to this delay less those beyond it, which changes sign at the median.
        group = Window.partitionBy(*grouping.keys)
        balance = 2 * F.sum("orders").over(group.orderBy(DELAY)) - F.sum("orders").over(
            group
        )
        day_counts = day_counts.withColumn("balance", balance)
    return day_counts.groupBy(*grouping.keys).agg(
        *(
            _aggregate_from_delay_counts(statistic).alias(name)
            for statistic, name in zip(grouping.statistics, grouping.features)
        )
    )


def stored_statistics(
    history: DataFrame, groupings: Sequence[Grouping]
) -> dict[Grouping, DataFrame]:
    """The statistics of several groupings. Stored, their size is known, and small ones join without a shuffle."""
    tables = map_concurrently(
        history.sparkSession,
        lambda by: materialize(group_statistics(history, by)),
        groupings,
    )
    return dict(zip(groupings, tables))


def with_group_statistics(
    orders: DataFrame, statistics: Mapping[Grouping, DataFrame]
) -> DataFrame:
    """Add to each order the statistics of its groups."""
    for grouping, table in statistics.items():
        orders = lookup(orders, table, *grouping.keys)
    return orders
