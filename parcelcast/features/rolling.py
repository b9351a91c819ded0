"""Rolling-window delay features computed over the orders preceding each order."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelcast.columns import CATEGORY, DELAY, DELIVERED_AT, ORDER_ID, PURCHASED_AT
from parcelcast.functions.numeric import flag, zero_if_null
from parcelcast.operators.sequences import (
    TrailingWindow,
    compute_latest_trailing_stats,
    with_running_totals,
    with_trailing_stats,
)

KNOWN_DELAY_HORIZON_DAYS = (7, 30, 90)


@dataclass(frozen=True)
class RollingDelay:
    """Spec for delay statistics over preceding orders, partitioned by `key`, or global if `key` is None.

    In the established feature names, a suffix such as `30d` counts orders, not days.
    """

    name: str
    key: str | None
    lengths: tuple[int, ...]
    with_spread: bool = False

    @property
    def windows(self) -> list[TrailingWindow]:
        statistics = (
            {"": "mean", "_std": "std", "_max": "max"}
            if self.with_spread
            else {"": "mean"}
        )
        return [
            TrailingWindow(
                f"{self.name}_delay{infix}_rolling_{length}d",
                self.key,
                statistic,
                length,
            )
            for length in self.lengths
            for infix, statistic in statistics.items()
        ]

    @property
    def features(self) -> list[str]:
        return [window.name for window in self.windows]


SELLER_ROLLING = RollingDelay("seller", "seller_id", (7, 30, 90), with_spread=True)
STATE_ROLLING = RollingDelay("state", "customer_state", (30, 90))
CATEGORY_ROLLING = RollingDelay("category", CATEGORY, (30,))
GLOBAL_ROLLING = RollingDelay("global", None, (30,))
# These keys have low cardinality, so their windows are best computed together.
SEGMENT_ROLLING = (STATE_ROLLING, CATEGORY_ROLLING, GLOBAL_ROLLING)
ROLLING_DELAYS = (SELLER_ROLLING, *SEGMENT_ROLLING)


def _fill_null_stddev(df: DataFrame, windows: Sequence[TrailingWindow]) -> DataFrame:
    """Replace null standard deviations, from windows with fewer than two orders, with 0."""
    return df.withColumns(
        {
            window.name: zero_if_null(window.name)
            for window in windows
            if window.statistic == "std"
        }
    )


def compute_rolling_delays(
    orders: DataFrame, *specs: RollingDelay, keep: Sequence[str] = ()
) -> DataFrame:
    """Compute rolling features per order. Orders with a null delay get features but do not contribute to others'.

    `keep` lists the key columns of `specs` to retain in the result.
    """
    windows = [window for spec in specs for window in spec.windows]
    delays = orders.select(
        ORDER_ID, *(spec.key for spec in specs if spec.key), PURCHASED_AT, DELAY
    )
    rolling_stats = with_trailing_stats(
        delays, [F.asc_nulls_last(PURCHASED_AT), ORDER_ID], DELAY, windows
    )
    return _fill_null_stddev(
        rolling_stats.select(ORDER_ID, *keep, *(window.name for window in windows)),
        windows,
    )


def compute_latest_rolling_delays(orders: DataFrame, spec: RollingDelay) -> DataFrame:
    """Compute the rolling features that the next order for each key would get, ignoring orders with no purchase time."""
    latest_stats = compute_latest_trailing_stats(
        orders.dropna(subset=[PURCHASED_AT]),
        [PURCHASED_AT, ORDER_ID],
        DELAY,
        spec.windows,
    )
    return _fill_null_stddev(latest_stats, spec.windows)


def compute_point_in_time_delays(
    orders: DataFrame, horizons: Sequence[int] = KNOWN_DELAY_HORIZON_DAYS
) -> DataFrame:
    """Compute the count and mean delay of the seller's other deliveries in each lookback window before each purchase.

    Avoids a self-join by using running totals over per-seller events: a delivery is added to every window when
    it occurs and subtracted from each when it expires, and each purchase takes the totals as of its timestamp.
    """
    delivered_at = F.col(DELIVERED_AT)
    purchased_at = F.col(PURCHASED_AT)
    delay = F.col(DELAY)
    age = F.col("age")

    def offset_delivery_time(days: int) -> Column:
        return delivered_at + F.make_dt_interval(F.lit(days))

    def build_event(timestamp: Column, days: int | None) -> Column:
        return F.struct(timestamp.alias("time"), F.lit(days).cast("int").alias("age"))

    # Purchase events have a null age, so they sort before delivery and expiry events with the same timestamp.
    event_array = F.array(
        build_event(purchased_at, None),
        *(build_event(offset_delivery_time(days), days) for days in (0, *horizons)),
    )
    # Invalid timestamps can put an order's own delivery inside its lookback windows.
    own_delivery_flags = [
        flag(
            (delivered_at < purchased_at) & (purchased_at <= offset_delivery_time(days))
        ).alias(f"own_{days}")
        for days in horizons
    ]
    events = orders.select(
        ORDER_ID, "seller_id", DELAY, *own_delivery_flags, F.inline(event_array)
    )
    # Only purchase events need the long order ID. Its hash is enough to distribute simultaneous events across tasks.
    events = events.withColumns(
        {"spread": F.hash(ORDER_ID), ORDER_ID: F.when(age.isNull(), F.col(ORDER_ID))}
    )

    deltas = {}
    for days in horizons:
        count_delta = flag(age == 0) - flag(age == days)
        deltas |= {f"orders_{days}": count_delta, f"delay_{days}": count_delta * delay}
    purchases = with_running_totals(
        events, "seller_id", ["time", "age", "spread"], deltas
    ).filter(age.isNull())

    def count_known_orders(days: int) -> Column:
        return zero_if_null(F.col(f"orders_{days}") - F.col(f"own_{days}"))

    def compute_avg_delay(days: int) -> Column:
        return F.try_divide(
            F.col(f"delay_{days}") - F.col(f"own_{days}") * delay,
            count_known_orders(days),
        )

    return purchases.select(
        ORDER_ID,
        *(count_known_orders(days).alias(f"known_orders_{days}d") for days in horizons),
        *(
            compute_avg_delay(days).alias(f"known_avg_delay_{days}d")
            for days in horizons
        ),
    )
