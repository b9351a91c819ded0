"""Test reports against hand-calculated results on small datasets."""

from datetime import datetime

import pytest

from parcelcast.columns import DELAY
from parcelcast.operators.distributions import (
    box_plot_statistics,
    compute_distribution_drift,
    compute_histograms,
)
from parcelcast.operators.reshape import measures_from_columns
from parcelcast.queries import features
from parcelcast.reports.forecasts import (
    compute_tuning_gain,
    compute_model_accuracy,
    rank_models,
)
from parcelcast.sources.schemas import EXPORT_SCHEMAS, FORECASTS_SCHEMA
from parcelcast.warehouse.losses import summarise_dropped_rows
from tests.marketplace import write_exports
from tests.support import collect_by_key, table


def make_numeric_df(spark, *values):
    return table(
        spark, "x double, nothing double", *((value, None) for value in values)
    )


def order(
    order_id: str,
    delivered_at: str | None,
    status: str | None = "delivered",
    customer: str = "c",
) -> list:
    return [
        order_id,
        customer,
        status,
        *["2023-01-01 00:00:00"] * 3,
        delivered_at,
        "2023-01-10 00:00:00",
    ]


def test_box_plot_whiskers_exclude_outliers(spark):
    """The quartiles are 3 and 7, so the IQR fences are -3 and 13."""
    df = make_numeric_df(spark, -4, 2, 3, 4, 5, 6, 7, 13, 18, None)
    box_stats = collect_by_key(
        box_plot_statistics(df, measures_from_columns(df.columns)), "measure"
    )
    assert box_stats == {
        "x": ("x", 9, 6, 3, 5, 7, 2, 13, 2),
        "nothing": ("nothing", 0, *[None] * 6, 0),
    }


def test_histogram_includes_max_in_last_bin_and_uses_unit_range_for_constants(spark):
    def collect_bins(num_bins: int, *values) -> list[tuple]:
        histogram_df = compute_histograms(
            make_numeric_df(spark, *values),
            measures_from_columns(["x", "nothing"]),
            [num_bins, num_bins],
        )
        return [row[2:] for row in sorted(histogram_df.collect())]

    assert collect_bins(4, 0, 1, 2, 8, None) == [
        (0, 2, 2),
        (2, 4, 1),
        (4, 6, 0),
        (6, 8, 1),
    ]
    assert collect_bins(2, 3, 3) == [(2.5, 3, 0), (3, 3.5, 2)]


def test_drift_is_max_difference_between_empirical_cdfs(spark):
    """At x = 2, the empirical CDF is 0.75 for historical values and 0.2 for recent values."""
    drift_df = compute_distribution_drift(
        make_numeric_df(spark, 1, 2, 2, 3, None),
        make_numeric_df(spark, 2, 3, 3, 3, 4),
        measures_from_columns(["x"]),
    )
    assert drift_df.first()[1:] == pytest.approx((4, 5, 2, 3, 50, 0.75 - 0.2))


@pytest.fixture(scope="module")
def accuracy(spark):
    """Return metrics for three models whose latest forecasts miss delays of 0 and 4 by 0.5, 1 and 2.5 days."""
    earlier_time = datetime(2023, 1, 1)
    later_time = datetime(2023, 1, 2)
    model_errors = {"boosted_tuned": 0.5, "boosted_baseline": 1.0, "linear": 2.5}
    forecasts = [
        (order_id, model, later_time, delay + error)
        for model, error in model_errors.items()
        for order_id, delay in (("a", 0), ("b", 4))
    ]
    forecasts += [
        ("a", "boosted_tuned", earlier_time, 99.0),
        ("b", "linear", datetime(2023, 1, 3), None),
        ("c", "other", later_time, 1.0),
    ]
    orders_df = table(spark, f"order_id string, {DELAY} long", ("a", 0), ("b", 4))
    return compute_model_accuracy(orders_df, table(spark, FORECASTS_SCHEMA, *forecasts))


def test_models_are_ranked_by_mean_normalised_metric(accuracy):
    assert sorted(rank_models(accuracy).collect()) == [
        ("boosted_baseline", 2, 1, 1, 0.75, round((0.75 + 0.75 + 0.875) / 3, 6), 2),
        ("boosted_tuned", 2, 0.5, 0.5, 0.9375, 1, 1),
        ("linear", 2, 2.5, 2.5, -0.5625, 0, 3),
    ]


def test_tuning_gain_compares_tuned_model_with_baseline(accuracy):
    assert compute_tuning_gain(accuracy).first() == (
        1,
        0.5,
        1,
        0.5,
        0.75,
        0.9375,
        50,
        25,
    )
    assert compute_tuning_gain(accuracy, tuned="absent").first() == (
        1,
        None,
        1,
        None,
        0.75,
        None,
        None,
        None,
    )


def test_scoring_features_join_history_by_key_and_default_to_zero(spark, tmp_path):
    """The seller's orders have delays of 4 and -2 days; a third, with no items or matching customer, is 7 days late."""
    exports = dict.fromkeys(EXPORT_SCHEMAS, []) | {
        "shop_orders": [
            order("late", "2023-01-14 00:00:00"),
            order("early", "2023-01-08 00:00:00"),
            order("bare", "2023-01-17 00:00:00", customer="nobody"),
        ],
        "recent_orders": [
            order("new", None, "shipped"),
            order("strange", "2023-01-11 00:00:00", customer="nobody"),
        ],
        "customers": [["c", "buyer", 1, "town", "SP"]],
        "sellers": [["s", 2, "town", "RJ"]],
        "products": [["p", "toys", 300.0, 1.0, 1.0, 1.0]],
        "order_items": [
            [order_id, 1, "p", "s", None, 20.0, 5.0]
            for order_id in ("late", "early", "new")
        ],
        "order_payments": [["new", 1, "boleto", 3, 25.0]],
        "geolocation": [[1, 0.0, 0.0, "town", "SP"], [2, 0.0, 1.0, "town", "RJ"]],
    }
    actual = collect_by_key(
        features.scoring_features(spark, write_exports(exports, tmp_path))
    )
    km_per_degree = 111.194927
    assert actual["new"][1:] == pytest.approx(
        (20, 5, 300, 3, km_per_degree, 1, 0.5, 2, 1, 1, 1, 1, 1, 1, 3, 0)
    )
    assert actual["strange"].seller_avg_delay == actual["strange"].price == 0
    assert (
        actual["strange"].distance_km,
        actual["strange"].global_delay_rolling_30d,
    ) == pytest.approx((km_per_degree, 3))


def test_dropped_rows_are_attributed_to_first_failed_rule(spark):
    on_time = "2023-01-10 00:00:00"
    orders = [
        order("a", None, None),
        *[order("b", None)] * 2,
        *[order("c", "pending")] * 2,
        order("d", "2023-01-23 00:00:00"),
        *[order("e", on_time)] * 4,
    ]
    payments = [
        ["a", 1, "not_defined", 0, 0.0],
        ["a", 2, "not_defined", 1, 0.0],
        ["a", 3, None, None, None],
    ]
    tables = {"shop_orders": orders, "order_payments": payments, "products": []}
    report = summarise_dropped_rows(
        *(table(spark, EXPORT_SCHEMAS[name], *rows) for name, rows in tables.items())
    ).collect()
    expected_counts = [
        (10, 1),
        (9, 2),
        (7, 4),
        (3, 1),
        (2, 1),
        (3, 1),
        (2, 1),
        (0, 0),
        (0, 0),
    ]
    assert [(row.rows_in, row.rows_dropped) for row in report] == expected_counts
    assert (report[0].dropped_pct, report[-1].dropped_pct) == (10, None)
