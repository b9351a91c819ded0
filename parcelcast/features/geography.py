"""Geographic features: shipping origin, destination and distance."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelcast.columns import ORDER_ID
from parcelcast.functions.geo import great_circle_km
from parcelcast.functions.numeric import finite, flag, percent
from parcelcast.operators.joins import lookup
from parcelcast.operators.quantiles import exact_quantile
from parcelcast.operators.reshape import first_row_per_key, deduplicate_by_key
from parcelcast.scratch import materialize
from parcelcast.warehouse.cleaning import Tables
from parcelcast.warehouse.geolocation import LAT, LNG, PREFIX, zip_centres
from parcelcast.warehouse.master import with_order_details

LONG_DISTANCE_KM = 1000
UNKNOWN_STATE = "UNKNOWN"

SHIPPING_DISTANCE_KM = "shipping_distance_km"
COORDINATES = ("customer_lat", "customer_lng", "seller_lat", "seller_lng")
DISTANCE_FEATURES = (
    *COORDINATES,
    "distance_km",
    "log_distance",
    "is_long_distance",
    "distance_per_freight",
)


def compute_zip_centroids(points: DataFrame) -> DataFrame:
    """Compute each zip prefix's centroid, materialized so the customer and seller joins get identical coordinates."""
    return materialize(zip_centres(points).select(PREFIX, LAT, LNG))


def with_shipping_distance(orders: DataFrame, coordinates: DataFrame) -> DataFrame:
    """Add the customer and seller zip prefix centroids, and the distance between them where both are known."""
    centroids = coordinates.select(PREFIX, LAT, LNG)
    for party in ("customer", "seller"):
        join_key = f"{party}_zip_code_prefix"
        orders = lookup(
            orders, centroids.toDF(join_key, f"{party}_lat", f"{party}_lng"), join_key
        )
    return orders.withColumn(
        SHIPPING_DISTANCE_KM, finite(great_circle_km(*map(F.col, COORDINATES)))
    )


def median_distance(located: DataFrame) -> float | None:
    return exact_quantile(located, F.col(SHIPPING_DISTANCE_KM), 0.5)


def _is_long_distance(distance: Column) -> Column:
    return flag(distance > LONG_DISTANCE_KM).alias("is_long_distance")


def with_distance_features(located: DataFrame, default_km: float | None) -> DataFrame:
    """Add the model's distance features, imputing missing distances with `default_km`."""
    distance = F.coalesce(SHIPPING_DISTANCE_KM, F.lit(default_km))
    freight = F.col("freight_value")
    return located.select(
        "*",
        distance.alias("distance_km"),
        F.log1p(distance).alias("log_distance"),
        _is_long_distance(distance),
        F.when(freight > 0, distance / freight)
        .otherwise(0.0)
        .alias("distance_per_freight"),
    )


def _join_addresses(order_sellers: DataFrame, tables: Tables) -> DataFrame:
    """Join (order, seller) pairs to the seller's address and, for cleaned orders, the customer's address."""
    order_customers = deduplicate_by_key(
        tables["orders"].select(ORDER_ID, "customer_id"), ORDER_ID
    )
    dimension_tables = {name: tables[name] for name in ("customers", "sellers")}
    return with_order_details(
        lookup(order_sellers, order_customers, ORDER_ID), dimension_tables
    )


def seller_distances(tables: Tables) -> DataFrame:
    """Compute the seller-to-customer distance for each seller of each cleaned order."""
    order_sellers = (
        tables["order_items"].select(ORDER_ID, "seller_id").dropna().distinct()
    )
    addresses = _join_addresses(order_sellers, tables).dropna(subset="customer_id")
    distances = with_shipping_distance(
        addresses, compute_zip_centroids(tables["geolocation"])
    )
    return distances.select(
        ORDER_ID,
        "seller_id",
        SHIPPING_DISTANCE_KM,
        _is_long_distance(F.col(SHIPPING_DISTANCE_KM)),
    )


def shipping_geography(tables: Tables) -> DataFrame:
    """Compute route features for each order with line items, using the first item's seller as the origin."""
    first_items = first_row_per_key(
        tables["order_items"], ORDER_ID, "order_item_id"
    ).select(ORDER_ID, "seller_id")
    return route_features(
        _join_addresses(first_items, tables),
        compute_zip_centroids(tables["geolocation"]),
    )


def route_features(orders: DataFrame, coordinates: DataFrame) -> DataFrame:
    """Compute state and distance features for orders already joined to seller and customer addresses."""
    shipments = with_shipping_distance(orders, coordinates).fillna(
        UNKNOWN_STATE, ["seller_state", "customer_state"]
    )
    origin = F.col("seller_state")
    destination = F.col("customer_state")
    same_state = F.when(
        (origin != UNKNOWN_STATE) & (destination != UNKNOWN_STATE),
        flag(origin == destination),
    )
    return shipments.select(
        ORDER_ID,
        origin,
        destination,
        same_state.alias("same_state"),
        (1 - same_state).alias("is_interstate"),
        SHIPPING_DISTANCE_KM,
        _is_long_distance(F.col(SHIPPING_DISTANCE_KM)),
    )


def shipping_summary(geography: DataFrame) -> DataFrame:
    """Return a single-row summary of same-state orders and shipping distances."""
    known_state_count = F.count("same_state")
    same_state_count = F.count_if(F.col("same_state") == 1)
    return geography.agg(
        F.count("*").alias("order_count"),
        known_state_count.alias("known_state_orders"),
        same_state_count.alias("same_state_orders"),
        percent(same_state_count, known_state_count).alias("same_state_pct"),
        F.count(SHIPPING_DISTANCE_KM).alias("distance_count"),
        F.avg(SHIPPING_DISTANCE_KM).alias("avg_distance_km"),
        F.max(SHIPPING_DISTANCE_KM).alias("max_distance_km"),
    )
