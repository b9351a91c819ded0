"""Jobs that compute order-level features, organised by feature group."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelcast.columns import CATEGORY, DELAY, ORDER_ID
from parcelcast.features import (
    customers,
    geography,
    history,
    logistics,
    payments,
    rolling,
    temporal,
)
from parcelcast.features.matrix import FEATURES, MODEL_TABLES, locate, with_features
from parcelcast.features.snapshot import HistorySnapshot
from parcelcast.functions.numeric import flag, zero_if_null
from parcelcast.operators.reshape import deduplicate_by_key
from parcelcast.queries import inputs
from parcelcast.scratch import materialize
from parcelcast.sources.exports import read_export
from parcelcast.warehouse.master import build_master_table

_SHIPPING_TABLES = ("orders", "customers", "order_items", "sellers", "geolocation")

# The features that an operator checks first when a new order's forecast looks wrong.
KEY_SCORING_FEATURES = (
    *(
        "price",
        "freight_value",
        "product_weight_g",
        "payment_installments",
        "distance_km",
    ),
    *("seller_avg_delay", "seller_delay_rate", "seller_order_count"),
    *("state_avg_delay", "category_avg_delay", "route_avg_delay"),
    *(f"{spec.name}_delay_rolling_30d" for spec in rolling.ROLLING_DELAYS),
)


def temporal_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute purchase calendar features and the days between fulfilment stages for each master order."""
    return temporal.temporal_features(inputs.master(spark, data_dir))


def logistics_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute size, weight, freight and product mix features for each order with line items."""
    return logistics.logistics_features(
        *inputs.load_cleaned_tables(spark, data_dir, "order_items", "products").values()
    )


def payment_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute payment value, method and risk features for each order with payments."""
    return payments.payment_features(
        inputs.load_cleaned_table(spark, data_dir, "order_payments")
    )


def customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute customer history, loyalty and city volume features for each cleaned order."""
    return customers.customer_features(
        *inputs.load_cleaned_tables(spark, data_dir, "orders", "customers").values()
    )


def shipping_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the origin state, destination state and shipping distance for each order with line items."""
    return geography.shipping_geography(
        inputs.load_cleaned_tables(spark, data_dir, *_SHIPPING_TABLES)
    )


def shipping_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise same-state order volume and shipping distances."""
    return geography.shipping_summary(shipping_geography(spark, data_dir))


def order_seller_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distance from each of an order's sellers to the customer."""
    return geography.seller_distances(
        inputs.load_cleaned_tables(spark, data_dir, *_SHIPPING_TABLES)
    )


def distance_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute coordinates and distance features per master order, imputing missing distances with the median."""
    tables = inputs.load_cleaned_tables(spark, data_dir, *_SHIPPING_TABLES)
    geocoded_df = geography.with_shipping_distance(
        build_master_table(tables),
        geography.compute_zip_centroids(tables["geolocation"]),
    )
    distances_df = materialize(
        geocoded_df.select(
            ORDER_ID,
            "freight_value",
            *geography.COORDINATES,
            geography.SHIPPING_DISTANCE_KM,
        )
    )
    features_df = geography.with_distance_features(
        distances_df, geography.median_distance(distances_df)
    )
    return features_df.select(ORDER_ID, *geography.DISTANCE_FEATURES)


def seller_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each master order with its seller's overall delay, price and freight statistics."""
    input_cols = ("seller_id", "price", "freight_value", DELAY)
    orders_df = materialize(
        inputs.master(spark, data_dir, "order_items").select(ORDER_ID, *input_cols)
    )
    return history.with_group_statistics(
        orders_df, history.stored_statistics(orders_df, [history.SELLER_GROUPING])
    ).drop(*input_cols)


def group_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each master order with delay statistics for its customer state, category, seller state and route."""
    input_cols = ("customer_state", CATEGORY, "seller_state", DELAY)
    master_df = inputs.master(
        spark, data_dir, "customers", "order_items", "products", "sellers"
    )
    orders_df = materialize(master_df.select(ORDER_ID, *input_cols))
    return history.with_group_statistics(
        orders_df, history.stored_statistics(orders_df, history.SEGMENT_GROUPINGS)
    ).drop(*input_cols)


def seller_rolling_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, standard deviation and maximum delay over the seller's previous 7, 30 and 90 orders."""
    return rolling.compute_rolling_delays(
        inputs.master(spark, data_dir, "order_items"), rolling.SELLER_ROLLING
    )


def state_category_rolling_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling mean delay over previous orders, by destination state and separately by category."""
    master_df = inputs.master(spark, data_dir, "customers", "order_items", "products")
    return rolling.compute_rolling_delays(
        master_df, rolling.STATE_ROLLING, rolling.CATEGORY_ROLLING
    )


def global_rolling_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean delay over the previous 30 orders across the marketplace."""
    return rolling.compute_rolling_delays(
        inputs.master(spark, data_dir), rolling.GLOBAL_ROLLING
    )


def seller_known_delay_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute point-in-time seller delay statistics over 7, 30 and 90 days, from deliveries before the purchase."""
    return rolling.compute_point_in_time_delays(
        inputs.master(spark, data_dir, "order_items")
    )


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delay and all numeric features for each master order."""
    return with_features(inputs.materialize_model_inputs(spark, data_dir)).select(
        ORDER_ID, DELAY, *FEATURES
    )


def scoring_features(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Build each recent order's key features from a history snapshot, with a count of nulls filled with 0."""
    tables = inputs.load_cleaned_tables(spark, data_dir, *MODEL_TABLES)
    centroids_df = geography.compute_zip_centroids(tables["geolocation"])
    snapshot_dir = inputs.create_run_output(spark, work_dir).path("history", "snapshot")
    HistorySnapshot.of(locate(build_master_table(tables), centroids_df)).save(
        spark, snapshot_dir
    )

    recent_df = deduplicate_by_key(
        read_export(spark, data_dir, "recent_orders"), ORDER_ID
    )
    orders_df = materialize(recent_df.select(ORDER_ID, "customer_id"))
    features_df = HistorySnapshot.load(spark, snapshot_dir).with_features(
        orders_df, tables, centroids_df
    )
    return features_df.select(
        ORDER_ID,
        *(zero_if_null(name).alias(name) for name in KEY_SCORING_FEATURES),
        sum(flag(F.isnull(name)) for name in KEY_SCORING_FEATURES).alias(
            "filled_count"
        ),
    )
