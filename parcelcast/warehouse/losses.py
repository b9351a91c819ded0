"""Counts of rows dropped between the raw exports and the gold layer, attributed to the first rule each row fails."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelcast.columns import DELAY, DELIVERED_AT, ESTIMATED_DELIVERY, ORDER_ID
from parcelcast.functions.numeric import percent
from parcelcast.operators.reshape import create_small_dataframe
from parcelcast.session import run_concurrently
from parcelcast.warehouse.cleaning import (
    order_drop_conditions,
    parse_order_times,
    payment_drop_conditions,
    product_drop_conditions,
)
from parcelcast.warehouse.master import (
    DELAY_RANGE,
    DelayRange,
    is_delay_in_range,
    with_delay,
)

_KEPT = "kept"


def _first_drop_reason(drop_conditions: Mapping[str, Column]) -> Column:
    return F.coalesce(
        *(F.when(condition, reason) for reason, condition in drop_conditions.items()),
        F.lit(_KEPT)
    )


def _count_by_drop_reason(
    df: DataFrame, drop_conditions: Mapping[str, Column]
) -> dict[str, int]:
    return dict.fromkeys([*drop_conditions, _KEPT], 0) | dict(
        df.groupBy(_first_drop_reason(drop_conditions)).count().collect()
    )


def _count_orders_by_drop_reason(
    orders: DataFrame, delay_range: DelayRange
) -> dict[str, int]:
    """Count all rows for the cleaning rules, then distinct orders for the rest, with duplicates reported separately."""
    cleaning_conditions = order_drop_conditions(orders)
    cleaning_reason = F.col("fault")
    delay_conditions = {
        "unknown_delay": F.col(DELAY).isNull(),
        "outlier": ~is_delay_in_range(delay_range),
    }
    flagged_df = parse_order_times(
        orders.withColumn("fault", _first_drop_reason(cleaning_conditions))
    )
    flagged_df = with_delay(
        flagged_df.select(ORDER_ID, "fault", DELIVERED_AT, ESTIMATED_DELIVERY)
    )
    drop_reason = F.when(
        cleaning_reason == _KEPT, _first_drop_reason(delay_conditions)
    ).otherwise(cleaning_reason)
    counts = dict.fromkeys(
        [*cleaning_conditions, "repeated", *delay_conditions, _KEPT], 0
    )
    for reason, row_count, order_count in (
        flagged_df.groupBy(drop_reason)
        .agg(F.count("*"), F.count_distinct(ORDER_ID))
        .collect()
    ):
        counts[reason] = row_count if reason in cleaning_conditions else order_count
        counts["repeated"] += row_count - counts[reason]
    return counts


def summarise_dropped_rows(
    orders: DataFrame,
    payments: DataFrame,
    products: DataFrame,
    delay_range: DelayRange = DELAY_RANGE,
) -> DataFrame:
    """Report input, dropped and output row counts for each rule applied to raw orders, payments and products."""
    table_counts = run_concurrently(
        orders.sparkSession,
        lambda: _count_orders_by_drop_reason(orders, delay_range),
        lambda: _count_by_drop_reason(payments, payment_drop_conditions()),
        lambda: _count_by_drop_reason(products, product_drop_conditions(products)),
    )
    report_rows = []
    for table_name, counts in zip(
        ("orders", "order_payments", "products"), table_counts
    ):
        remaining = sum(counts.values())
        for rule_number, (rule_name, dropped) in enumerate(
            list(counts.items())[:-1], start=1
        ):
            report_rows.append(
                (
                    table_name,
                    rule_name,
                    rule_number,
                    remaining,
                    dropped,
                    remaining - dropped,
                )
            )
            remaining -= dropped
    schema = "table_name string, rule_name string, rule_number int, rows_in long, rows_dropped long, rows_out long"
    report = create_small_dataframe(orders.sparkSession, report_rows, schema)
    return report.withColumn(
        "dropped_pct", percent(F.col("rows_dropped"), F.col("rows_in"))
    )
