"""Reshaping helpers: small constant DataFrames, unpivoting to long format and deduplication by key."""

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Named numeric expressions. The names are data, not column names, so they may contain dots or differ only in case.
Measures = Mapping[str, Column]

MEASURE_COL = "measure_number"
VALUE_COL = "value"

SUMMARY_ROW_LIMIT = 200_000


def measures_from_columns(columns: Iterable[str]) -> dict[str, Column]:
    return {name: F.col(name) for name in columns}


def require_columns(rows: DataFrame, columns: Iterable[str], table_label: str) -> None:
    missing = [name for name in columns if name not in rows.columns]
    if missing:
        raise ValueError(f"{table_label} lacks the columns {', '.join(missing)}")


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from a few rows of settings or fitted values, using Arrow to avoid Python workers."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def collect_summary(summary_df: DataFrame) -> list[Row]:
    """Collect a small DataFrame, such as a report. Raise rather than truncate if it exceeds `SUMMARY_ROW_LIMIT`."""
    rows = summary_df.limit(SUMMARY_ROW_LIMIT + 1).collect()
    if len(rows) > SUMMARY_ROW_LIMIT:
        raise ValueError(
            f"expected a summary of at most {SUMMARY_ROW_LIMIT} rows: {', '.join(summary_df.columns)}"
        )
    return rows


def materialize_summary(summary_df: DataFrame) -> DataFrame:
    """Evaluate a summary eagerly so it can be reused without recomputation."""
    return create_small_dataframe(
        summary_df.sparkSession, collect_summary(summary_df), summary_df.schema
    )


def unpivot_measures(rows: DataFrame, measures: Measures, *keep: str) -> DataFrame:
    """Unpivot to one row per measure value, identifying measures by index and dropping nulls and NaNs.

    Grouping the result by measure summarises hundreds of columns in one scan with one small aggregate. Exploding
    an array would give the same rows, but codegen would emit a single method too large for the JVM to compile.
    """
    indexed_cols = [
        value.alias(str(index))
        for index, value in enumerate(measures.values() or [F.lit(None)])
    ]
    values_df = rows.unpivot(list(keep), indexed_cols, MEASURE_COL, VALUE_COL)
    return values_df.select(
        *keep, F.col(MEASURE_COL).cast("int"), F.col(VALUE_COL).cast("double")
    ).dropna(subset=VALUE_COL)


def summarise_measures(
    values_df: DataFrame, measures: Measures, name: str, **aggregates: Column
) -> DataFrame:
    """Aggregate long-format values to one row per measure with its name, `value_count` and the given aggregates."""
    agg_exprs = [aggregate.alias(alias) for alias, aggregate in aggregates.items()]
    summary_df = values_df.groupBy(MEASURE_COL).agg(
        F.count("*").alias("value_count"), *agg_exprs
    )
    names_df = create_small_dataframe(
        values_df.sparkSession, enumerate(measures), f"{MEASURE_COL} int, {name} string"
    )
    return (
        names_df.join(F.broadcast(summary_df), MEASURE_COL, "left")
        .drop(MEASURE_COL)
        .fillna({"value_count": 0})
    )


def deduplicate_by_key(rows: DataFrame, key: str) -> DataFrame:
    """Deduplicate by `key`, assuming that rows with the same key are identical."""
    return rows.dropDuplicates([key])


def first_row_per_key(rows: DataFrame, key: str, order: str) -> DataFrame:
    """Return the row with the lowest `order` value for each key. The `order` column must not contain nulls.

    Partial aggregation reduces hot keys before the shuffle, and unused columns are pruned from the scan.
    """
    return rows.groupBy(key).agg(
        *(F.min_by(name, order).alias(name) for name in rows.columns if name != key)
    )


def add_missing_columns(
    rows: DataFrame, columns: Iterable[str], kind: str
) -> DataFrame:
    """Add any missing `columns` as nulls of data type `kind`."""
    return rows.withColumns(
        {name: F.lit(None).cast(kind) for name in columns if name not in rows.columns}
    )
