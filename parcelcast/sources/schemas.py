"""Schemas, export names and key columns of the marketplace tables."""

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from parcelcast.columns import ORDER_TIMESTAMPS

TEXT = StringType()
INTEGER = LongType()
NUMBER = DoubleType()
TIME = TimestampNTZType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType([StructField(name, dtype) for name, dtype in columns.items()])


@dataclass(frozen=True)
class TableSpec:
    """Definition of an exported table. Incremental loads use `keys` to identify new rows."""

    export: str
    keys: tuple[str, ...]
    schema: StructType


# Timestamps are read as strings because exports contain values such as 'pending'; they are parsed during cleaning.
ORDERS_SCHEMA = _build_schema(
    order_id=TEXT,
    customer_id=TEXT,
    order_status=TEXT,
    **dict.fromkeys(ORDER_TIMESTAMPS, TEXT)
)
FORECASTS_SCHEMA = _build_schema(
    order_id=TEXT, model_name=TEXT, scored_at=TIME, forecast_days=NUMBER
)
METRIC_FILES_SCHEMA = _build_schema(file_path=TEXT, file_text=TEXT)

TABLES = {
    "orders": TableSpec("shop_orders", ("order_id",), ORDERS_SCHEMA),
    "customers": TableSpec(
        "customers",
        ("customer_id",),
        _build_schema(
            customer_id=TEXT,
            customer_unique_id=TEXT,
            customer_zip_code_prefix=INTEGER,
            customer_city=TEXT,
            customer_state=TEXT,
        ),
    ),
    "order_items": TableSpec(
        "order_items",
        ("order_id", "order_item_id"),
        _build_schema(
            order_id=TEXT,
            order_item_id=INTEGER,
            product_id=TEXT,
            seller_id=TEXT,
            shipping_limit_date=TEXT,
            price=NUMBER,
            freight_value=NUMBER,
        ),
    ),
    "products": TableSpec(
        "products",
        ("product_id",),
        _build_schema(
            product_id=TEXT,
            product_category_name=TEXT,
            product_weight_g=NUMBER,
            product_length_cm=NUMBER,
            product_height_cm=NUMBER,
            product_width_cm=NUMBER,
        ),
    ),
    "sellers": TableSpec(
        "sellers",
        ("seller_id",),
        _build_schema(
            seller_id=TEXT,
            seller_zip_code_prefix=INTEGER,
            seller_city=TEXT,
            seller_state=TEXT,
        ),
    ),
    "order_payments": TableSpec(
        "order_payments",
        ("order_id", "payment_sequential"),
        _build_schema(
            order_id=TEXT,
            payment_sequential=INTEGER,
            payment_type=TEXT,
            payment_installments=INTEGER,
            payment_value=NUMBER,
        ),
    ),
    "order_reviews": TableSpec(
        "order_reviews",
        ("review_id",),
        _build_schema(
            review_id=TEXT,
            order_id=TEXT,
            review_score=INTEGER,
            review_comment_title=TEXT,
            review_comment_message=TEXT,
        ),
    ),
    "geolocation": TableSpec(
        "geolocation",
        ("geolocation_zip_code_prefix", "geolocation_lat", "geolocation_lng"),
        _build_schema(
            geolocation_zip_code_prefix=INTEGER,
            geolocation_lat=NUMBER,
            geolocation_lng=NUMBER,
            geolocation_city=TEXT,
            geolocation_state=TEXT,
        ),
    ),
    "category_translation": TableSpec(
        "category_translation",
        ("product_category_name",),
        _build_schema(product_category_name=TEXT, product_category_name_english=TEXT),
    ),
}

EXPORT_SCHEMAS = {
    **{spec.export: spec.schema for spec in TABLES.values()},
    "recent_orders": ORDERS_SCHEMA,
    "forecast_log": FORECASTS_SCHEMA,
    "metric_files": METRIC_FILES_SCHEMA,
}
