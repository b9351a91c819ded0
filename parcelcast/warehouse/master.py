"""The master table: one row per delivered order, with its delay and the attributes that may explain it."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelcast.columns import (
    CATEGORY,
    DELAY,
    DELIVERED_AT,
    ESTIMATED_DELIVERY,
    ORDER_ID,
    ORDER_TIMESTAMPS,
)
from parcelcast.functions.times import whole_days_between
from parcelcast.operators.joins import lookup, matching, unseen
from parcelcast.operators.reshape import first_row_per_key, deduplicate_by_key
from parcelcast.scratch import materialize_bucketed
from parcelcast.session import run_concurrently
from parcelcast.warehouse.cleaning import Tables, parse_order_times

# Inclusive delay bounds in days. Orders outside them are outliers, excluded from models and KPIs.
DelayRange = tuple[int, int]
DELAY_RANGE = (-3, 12)

MASTER_COLUMNS = (
    *(ORDER_ID, "customer_id", "order_status", *ORDER_TIMESTAMPS),
    *(
        "customer_unique_id",
        "customer_zip_code_prefix",
        "customer_city",
        "customer_state",
    ),
    *(
        "order_item_id",
        "product_id",
        "seller_id",
        "shipping_limit_date",
        "price",
        "freight_value",
    ),
    *(CATEGORY, "product_category_name_english"),
    *("product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm"),
    *("seller_zip_code_prefix", "seller_city", "seller_state"),
    *("payment_sequential", "payment_type", "payment_installments", "payment_value"),
    *("review_id", "review_score", DELAY),
)

# Tables with multiple rows per order, mapped to the column whose lowest value selects the row to keep.
_ORDER_CHILD_TABLES = {
    "order_items": "order_item_id",
    "order_payments": "payment_sequential",
    "order_reviews": "review_id",
}
_DIMENSIONS = {
    "customers": "customer_id",
    "products": "product_id",
    "sellers": "seller_id",
    "category_translation": CATEGORY,
}
# Join keys of the tables that join directly to orders. These tables grow with order volume.
ORDER_JOIN_KEYS = dict.fromkeys(_ORDER_CHILD_TABLES, ORDER_ID) | {
    "customers": "customer_id"
}


def with_delay(orders: DataFrame) -> DataFrame:
    """Add the delay column: whole days from estimated to actual delivery, rounded down."""
    return orders.withColumn(
        DELAY, whole_days_between(ESTIMATED_DELIVERY, DELIVERED_AT)
    )


def order_delays(orders: DataFrame) -> DataFrame:
    """Return one row per order, with its delay."""
    return deduplicate_by_key(with_delay(orders), ORDER_ID)


def is_delay_in_range(delay_range: DelayRange = DELAY_RANGE) -> Column:
    return F.col(DELAY).between(*delay_range)


def select_master_orders(
    orders: DataFrame, delay_range: DelayRange = DELAY_RANGE
) -> DataFrame:
    """Filter cleaned orders to those with a known, in-range delay and deduplicate them.

    Duplicates are identical rows, so outliers can be filtered out before the shuffle.
    """
    return deduplicate_by_key(
        with_delay(orders).filter(is_delay_in_range(delay_range)), ORDER_ID
    )


def select_holdout_orders(
    recent_orders: DataFrame,
    earlier_orders: DataFrame,
    delay_range: DelayRange = DELAY_RANGE,
) -> DataFrame:
    """Select a holdout set from raw recent orders: any status, not in `earlier_orders`, and with an in-range delay."""
    return unseen(
        select_master_orders(parse_order_times(recent_orders), delay_range),
        earlier_orders,
        ORDER_ID,
    )


def with_order_details(orders: DataFrame, tables: Tables) -> DataFrame:
    """Join each order to its first item, payment and review, its customer, and the item's product and seller.

    Only the tables provided are joined. Each is reduced to one row per key first to prevent join fan-out.
    The joins on order id run first because they share the same partitioning.
    """
    for table_name, sort_column in _ORDER_CHILD_TABLES.items():
        if table_name in tables:
            orders = orders.join(
                first_row_per_key(tables[table_name], ORDER_ID, sort_column),
                ORDER_ID,
                "left",
            )
    for table_name, join_key in _DIMENSIONS.items():
        if table_name in tables:
            orders = lookup(
                orders, deduplicate_by_key(tables[table_name], join_key), join_key
            )
    return orders


def filter_tables_to_orders(orders: DataFrame, tables: Tables) -> dict[str, DataFrame]:
    """Return the tables for a materialized batch of orders, filtering those in `ORDER_JOIN_KEYS` to matching rows."""
    filtered_tables = {
        name: matching(tables[name], orders, key)
        for name, key in ORDER_JOIN_KEYS.items()
        if name in tables
    }
    return {**tables, **filtered_tables, "orders": orders}


def denormalize_order_items(tables: Tables) -> dict[str, DataFrame]:
    """Return only the `ORDER_JOIN_KEYS` tables, with each order's first item joined to its product and seller."""
    first_items = first_row_per_key(
        tables["order_items"], ORDER_ID, _ORDER_CHILD_TABLES["order_items"]
    )
    item_dimensions = {
        name: df for name, df in tables.items() if name not in ORDER_JOIN_KEYS
    }
    order_tables = {name: df for name, df in tables.items() if name in ORDER_JOIN_KEYS}
    return order_tables | {
        "order_items": with_order_details(first_items, item_dimensions)
    }


def denormalize_orders(tables: Tables) -> dict[str, DataFrame]:
    """Return the tables with `customers` merged into `orders`, deduplicated and materialized for reuse across jobs."""
    other_tables = {name: df for name, df in tables.items() if name != "customers"}
    orders = with_order_details(tables["orders"], {"customers": tables["customers"]})
    return other_tables | {
        "orders": materialize_bucketed(deduplicate_by_key(orders, ORDER_ID), ORDER_ID)
    }


def _materialize_items_with_products(tables: Tables) -> DataFrame:
    items = with_order_details(tables["order_items"], {"products": tables["products"]})
    return materialize_bucketed(
        items.select(*(name for name in MASTER_COLUMNS if name in items.columns)),
        ORDER_ID,
    )


def bucket_tables_by_order(tables: Tables) -> dict[str, DataFrame]:
    """Return the tables with `customers` merged into orders and `products` into items, both bucketed by order id."""
    denormalized_tables, items = run_concurrently(
        tables["orders"].sparkSession,
        lambda: denormalize_orders(tables),
        lambda: _materialize_items_with_products(tables),
    )
    return {
        name: df for name, df in denormalized_tables.items() if name != "products"
    } | {"order_items": items}


def build_master_table(
    tables: Tables, delay_range: DelayRange = DELAY_RANGE
) -> DataFrame:
    """Build the master table with the columns available from the given tables."""
    enriched_orders = with_order_details(
        select_master_orders(tables["orders"], delay_range), tables
    )
    return enriched_orders.select(
        *(name for name in MASTER_COLUMNS if name in enriched_orders.columns)
    )
