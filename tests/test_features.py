"""Test cleaning rules, the master table and order features against hand-calculated results."""

import math
from datetime import datetime, timedelta

import pytest

from parcelcast.columns import APPROVED_AT, DELAY, DELIVERED_AT, PURCHASED_AT
from parcelcast.features.history import SELLER_GROUPING, group_statistics
from parcelcast.features.rolling import (
    RollingDelay,
    compute_point_in_time_delays,
    compute_rolling_delays,
)
from parcelcast.operators.joins import unseen
from parcelcast.sources.schemas import TABLES
from parcelcast.warehouse.cleaning import clean_table
from parcelcast.warehouse.master import build_master_table
from tests.support import collect_by_key, table, values

PROMISED_DELIVERY_TIME = datetime(2023, 5, 20)


def order(
    order_id: str,
    days_late: float = 0,
    status: str = "delivered",
    approved: str | None = "2023-05-01 12:00:00",
):
    delivered_at = str(PROMISED_DELIVERY_TIME + timedelta(days=days_late))
    return (
        order_id,
        "c",
        status,
        "2023-05-01 10:00:00",
        approved,
        "2023-05-03 09:00:00",
        delivered_at,
        str(PROMISED_DELIVERY_TIME),
    )


@pytest.fixture
def cleaned(spark):
    return lambda table_name, *rows: clean_table(
        table_name, table(spark, TABLES[table_name].schema, *rows)
    )


def test_cleaning_drops_incomplete_orders_and_nulls_invalid_timestamps(cleaned):
    invalid_orders = [
        order("a", status="shipped"),
        order("b", status="Delivered"),
        order("c", approved=None),
    ]
    orders_df = cleaned("orders", *invalid_orders, *[order("d", approved="?")] * 2)
    assert orders_df.select("order_id", APPROVED_AT).collect() == [
        ("d", None),
        ("d", None),
    ]


def test_cleaning_drops_only_invalid_payments(cleaned):
    invalid = [("boleto", 0, 5.0), ("not_defined", 1, 0.0)]
    valid = [("CREDIT_CARD", None, 5.0), ("not_defined", 1, None), (None, 1, 0.0)]
    payments_df = cleaned(
        "order_payments",
        *(("a", index, *payment) for index, payment in enumerate(invalid + valid)),
    )
    assert values(payments_df, "payment_type", order="payment_sequential") == [
        "Credit Card",
        "Not Defined",
        None,
    ]


def test_anti_join_preserves_duplicates_and_is_null_safe(spark):
    existing_df = table(spark, "a string, b int", ("x", 1), ("x", 1), (None, 1))
    incoming_df = table(
        spark, "a string, b int", ("x", 1), ("x", 2), ("x", 2), (None, 1), (None, 3)
    )
    assert values(unseen(incoming_df, existing_df, "a", "b"), "b", order="b") == [
        2,
        2,
        3,
    ]


def test_master_table_excludes_delay_outliers(cleaned):
    orders_df = cleaned(
        "orders", order("a", -3.01), order("b", -3), order("c", 12.99), order("d", 13)
    )
    assert values(build_master_table({"orders": orders_df}), DELAY) == [-3, 12]
    assert values(
        build_master_table({"orders": orders_df}, delay_range=(-30, 60)), DELAY
    ) == [-4, -3, 12, 13]


def test_master_table_has_one_row_per_order_with_first_item_payment_and_review(cleaned):
    order_items = [
        ("full", 9, "p", "s", None, 5.0, 1.0),
        ("full", 4, "q", None, None, None, 2.0),
    ]
    tables = {
        "orders": cleaned("orders", order("full"), order("full"), order("bare")),
        "order_items": cleaned("order_items", *order_items),
        "order_payments": cleaned(
            "order_payments",
            ("full", 1, "voucher", 0, 1.0),
            ("full", 2, "boleto", 1, 2.0),
        ),
        "order_reviews": cleaned(
            "order_reviews", ("a", "full", 1, None, None), ("Z", "full", 5, None, None)
        ),
    }
    master_df = build_master_table(tables).select(
        "order_id", "product_id", "seller_id", "price", "payment_type", "review_score"
    )
    assert sorted(master_df.collect()) == [
        ("bare", None, None, None, None, None),
        ("full", "q", None, None, "Boleto", 5),
    ]


def test_group_statistics_interpolate_the_median(spark):
    sales = [("s", delay, 10.0, None) for delay in (-1, 0, 3, 10)] + [
        ("t", 2, 1.0, 1.0),
        (None, 2, 1.0, 1.0),
    ]
    orders_df = table(
        spark,
        f"seller_id string, {DELAY} long, price double, freight_value double",
        *sales,
    )
    multi_order_stats, single_order_stats = sorted(
        group_statistics(orders_df, SELLER_GROUPING).collect()
    )
    assert multi_order_stats[1:] == pytest.approx(
        (3.0, math.sqrt(74 / 3), 1.5, 4, None, 10.0, 0.5)
    )
    assert single_order_stats[1:4] == (2.0, None, 2.0)


def test_rolling_delay_uses_only_preceding_orders_and_sorts_null_timestamps_last(spark):
    first_day = datetime(2023, 1, 1)
    second_day = datetime(2023, 1, 2)
    sales = [
        ("a", first_day, 2),
        ("b", second_day, 4),
        ("c", second_day, 9),
        ("A", None, 1),
    ]
    orders_df = table(
        spark, f"order_id string, {PURCHASED_AT} timestamp_ntz, {DELAY} long", *sales
    )
    actual = collect_by_key(
        compute_rolling_delays(
            orders_df, RollingDelay("all", None, (2,), with_spread=True)
        )
    )
    expected = {
        "a": (None, 0, None),
        "b": (2, 0, 2),
        "c": (3, math.sqrt(2), 4),
        "A": (6.5, math.sqrt(12.5), 9),
    }
    assert {order_id: row[1:] for order_id, row in actual.items()} == expected


def test_point_in_time_delays_include_window_start_and_exclude_purchase_time(spark):
    purchased_at = datetime(2023, 6, 10)
    one_second = timedelta(seconds=1)
    window_start = purchased_at - timedelta(days=7)
    deliveries = {
        1: purchased_at,
        2: purchased_at - one_second,
        4: window_start,
        8: window_start - one_second,
    }
    sales = [
        (f"earlier{delay}", "s", None, delivered_at, delay)
        for delay, delivered_at in deliveries.items()
    ]
    schema = f"order_id string, seller_id string, {PURCHASED_AT} timestamp_ntz, {DELIVERED_AT} timestamp_ntz, {DELAY} long"
    orders_df = table(
        spark,
        schema,
        *sales,
        ("new", "s", purchased_at, purchased_at - timedelta(days=1), 12),
    )
    actual = collect_by_key(compute_point_in_time_delays(orders_df, [7, 30]))
    assert actual["new"][1:] == (2, 3, 3.0, 14 / 3)
    assert actual["earlier1"][1:] == (0, 0, None, None)
