"""Cleaning rules that transform raw exports into bronze rows, for both batch and streaming DataFrames."""

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelcast.columns import ORDER_TIMESTAMPS
from parcelcast.functions.text import title_case
from parcelcast.functions.times import parse_time
from parcelcast.sources.exports import read_export
from parcelcast.sources.schemas import TABLES

# Cleaned tables keyed by name, including duplicate rows, as stored in the silver layer.
Tables = Mapping[str, DataFrame]

# These types cover nearly all payments, so they get a fast path that skips the slow generic title-casing.
_STANDARD_PAYMENT_TYPES = ("credit_card", "boleto", "voucher", "debit_card")


def parse_order_times(orders: DataFrame) -> DataFrame:
    return orders.withColumns(
        {name: parse_time(F.col(name)) for name in ORDER_TIMESTAMPS}
    )


def _has_null(df: DataFrame) -> Column:
    return reduce(or_, map(F.isnull, df.columns))


def order_drop_conditions(orders: DataFrame) -> dict[str, Column]:
    """Return the conditions for dropping an order, keyed by reason. Drop conditions in this module are never null."""
    status = F.col("order_status")
    return {
        "not_delivered": status.isNull() | (status != "delivered"),
        "has_null": _has_null(orders),
    }


def payment_drop_conditions() -> dict[str, Column]:
    return {
        "zero_installments": F.col("payment_installments").eqNullSafe(0),
        "void": F.col("payment_type").eqNullSafe("not_defined")
        & F.col("payment_value").eqNullSafe(0),
    }


def product_drop_conditions(products: DataFrame) -> dict[str, Column]:
    return {
        "has_null": _has_null(products),
        "zero_weight": F.col("product_weight_g").eqNullSafe(0),
    }


def _drop_invalid_rows(
    df: DataFrame, drop_conditions: Mapping[str, Column]
) -> DataFrame:
    return df.filter(~reduce(or_, drop_conditions.values()))


def clean_orders(orders: DataFrame) -> DataFrame:
    """Keep delivered orders with no null fields. Unparseable timestamps become null, but their rows are kept."""
    return parse_order_times(_drop_invalid_rows(orders, order_drop_conditions(orders)))


def clean_order_items(items: DataFrame) -> DataFrame:
    return items.withColumn(
        "shipping_limit_date", parse_time(F.col("shipping_limit_date"))
    )


def clean_payments(payments: DataFrame) -> DataFrame:
    """Drop invalid payments and format payment types for display: 'credit_card' becomes 'Credit Card'."""
    payment_type = F.col("payment_type")
    valid_payments = _drop_invalid_rows(payments, payment_drop_conditions())
    standard_labels = [
        F.when(payment_type == raw, raw.replace("_", " ").title())
        for raw in _STANDARD_PAYMENT_TYPES
    ]
    return valid_payments.withColumn(
        "payment_type",
        F.coalesce(*standard_labels, title_case(F.translate(payment_type, "_", " "))),
    )


def clean_reviews(reviews: DataFrame) -> DataFrame:
    """Drop the free-text columns, which no job reads."""
    return reviews.drop("review_comment_title", "review_comment_message")


def clean_products(products: DataFrame) -> DataFrame:
    """Keep products with no null fields and a non-zero weight."""
    return _drop_invalid_rows(products, product_drop_conditions(products))


_CLEANING_RULES = {
    "orders": clean_orders,
    "order_items": clean_order_items,
    "order_payments": clean_payments,
    "order_reviews": clean_reviews,
    "products": clean_products,
}


def clean_table(table_name: str, df: DataFrame) -> DataFrame:
    """Apply the table's cleaning rule, if it has one."""
    return _CLEANING_RULES[table_name](df) if table_name in _CLEANING_RULES else df


def read_cleaned_exports(
    spark: SparkSession, export_dir: str, *table_names: str
) -> dict[str, DataFrame]:
    """Read and clean the Parquet exports in a directory, for analysis without loading them into the lake first."""
    return {
        name: clean_table(name, read_export(spark, export_dir, TABLES[name].export))
        for name in table_names
    }
