"""Numeric feature matrix for the delay models."""

from collections.abc import Collection, Iterable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelcast.columns import CATEGORY, DELAY, ORDER_ID, PURCHASED_AT
from parcelcast.features.geography import (
    COORDINATES,
    DISTANCE_FEATURES,
    SHIPPING_DISTANCE_KM,
    median_distance,
    with_distance_features,
    with_shipping_distance,
    compute_zip_centroids,
)
from parcelcast.features.history import (
    GROUPINGS,
    SEGMENT_GROUPINGS,
    SELLER_GROUPING,
    stored_statistics,
    with_group_statistics,
)
from parcelcast.features.rolling import (
    ROLLING_DELAYS,
    SEGMENT_ROLLING,
    SELLER_ROLLING,
    compute_rolling_delays,
)
from parcelcast.functions.numeric import finite
from parcelcast.scratch import materialize
from parcelcast.session import run_concurrently
from parcelcast.warehouse.cleaning import Tables
from parcelcast.warehouse.master import build_master_table, with_order_details

BASE_FEATURES = (
    "price",
    "freight_value",
    "product_weight_g",
    "product_length_cm",
    "product_height_cm",
    "product_width_cm",
    "payment_installments",
    "payment_value",
)
FEATURES = (
    *BASE_FEATURES,
    *DISTANCE_FEATURES,
    *(name for spec in (*GROUPINGS, *ROLLING_DELAYS) for name in spec.features),
)
# All other features are statistics of the delay, whose range is bounded.
_UNBOUNDED_FEATURES = (
    *BASE_FEATURES,
    *DISTANCE_FEATURES,
    "seller_avg_freight",
    "seller_avg_price",
)
# Reviews are written after delivery, so they are excluded to prevent target leakage.
MODEL_TABLES = (
    "orders",
    "customers",
    "order_items",
    "products",
    "sellers",
    "order_payments",
    "geolocation",
)
_MODEL_COLUMNS = (
    *(
        ORDER_ID,
        PURCHASED_AT,
        DELAY,
        "seller_id",
        "order_status",
        CATEGORY,
        "payment_type",
    ),
    *(
        "customer_state",
        "customer_city",
        "seller_state",
        "seller_city",
        *COORDINATES,
        SHIPPING_DISTANCE_KM,
        *BASE_FEATURES,
    ),
)


def locate(master: DataFrame, coordinates: DataFrame, *extra_cols: str) -> DataFrame:
    """Add coordinates and distances to the master table, and materialize the model columns and `extra_cols` for reuse."""
    geocoded_df = with_shipping_distance(master, coordinates)
    return materialize(
        geocoded_df.select(*dict.fromkeys([*_MODEL_COLUMNS, *extra_cols]))
    )


def build_geocoded_master(tables: Tables, *extra_cols: str) -> DataFrame:
    """Build and geocode the master table from cleaned tables. Customers join before items and payments widen the rows."""
    other_tables = {name: df for name, df in tables.items() if name != "customers"}
    orders = with_order_details(tables["orders"], {"customers": tables["customers"]})
    return locate(
        build_master_table(other_tables | {"orders": orders}),
        compute_zip_centroids(tables["geolocation"]),
        *extra_cols
    )


def sanitize_features(df: DataFrame, features: Collection[str] = FEATURES) -> DataFrame:
    dtypes = dict(df.dtypes)
    cols_to_sanitize = [
        name
        for name in features
        if name in _UNBOUNDED_FEATURES or dtypes[name] != "double"
    ]
    return df.withColumns(
        {name: finite(F.col(name).cast("double")) for name in cols_to_sanitize}
    )


def with_features(
    geocoded_df: DataFrame,
    history_filter: Column | None = None,
    features: Collection[str] = FEATURES,
) -> DataFrame:
    """Add features to geocoded master table orders, as doubles that are finite or null.

    Only orders matching `history_filter` contribute to the statistics and windows, which prevents target
    leakage from held-out orders into any row's features. By default all orders contribute.
    """

    def select_required(specs: Iterable) -> list:
        return [
            spec for spec in specs if any(name in features for name in spec.features)
        ]

    history_filter = F.lit(True) if history_filter is None else history_filter
    history = geocoded_df.filter(history_filter)
    masked_df = geocoded_df.withColumn(DELAY, F.when(history_filter, F.col(DELAY)))

    def compute_rolling(specs: list, *keep: str) -> DataFrame | None:
        return compute_rolling_delays(masked_df, *specs, keep=keep) if specs else None

    median_km, seller_stats, segment_stats, seller_rolling, segment_rolling = (
        run_concurrently(
            geocoded_df.sparkSession,
            partial(median_distance, history),
            partial(stored_statistics, history, select_required([SELLER_GROUPING])),
            partial(stored_statistics, history, select_required(SEGMENT_GROUPINGS)),
            partial(
                compute_rolling,
                select_required([SELLER_ROLLING]),
                *SELLER_GROUPING.keys
            ),
            partial(compute_rolling, select_required(SEGMENT_ROLLING)),
        )
    )
    # Widen rows as late as possible. Seller statistics may be too large to broadcast, so join them to the narrow
    # rolling features first. Segment statistics are small enough to join without a shuffle, so join them last.
    if seller_rolling is None:
        df = with_group_statistics(geocoded_df, seller_stats)
    else:
        df = geocoded_df.join(
            with_group_statistics(seller_rolling, seller_stats).drop(
                *SELLER_GROUPING.keys
            ),
            ORDER_ID,
        )
    if segment_rolling is not None:
        df = df.join(segment_rolling, ORDER_ID)
    df = with_group_statistics(df, segment_stats)
    return sanitize_features(with_distance_features(df, median_km), features)
