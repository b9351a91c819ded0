"""Read and write marketplace exports in Parquet or CSV format."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from parcelcast.operators.reshape import require_columns
from parcelcast.sources.csv_records import read_records
from parcelcast.sources.schemas import EXPORT_SCHEMAS, INTEGER, NUMBER

# Values treated as null in a CSV export, in addition to the empty string.
NULL_MARKERS = ("NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None")

# RFC 4180: quotes are escaped by doubling, backslashes are literal, and whitespace is preserved.
CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Gzip files are not splittable, so keep them small.
_GZIP_WRITE_OPTIONS = {"compression": "gzip", "maxRecordsPerFile": 200_000}
# Numeric patterns for schema inference. Longer digit strings are identifiers that would lose precision as doubles.
_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
_NUMBER_PATTERN = r"\A[+-]?([0-9]{1,15}|([0-9]+\.[0-9]*|\.[0-9]+)([eE][+-]?[0-9]{1,2})?|[0-9]+[eE][+-][0-9]{1,2})\z"


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the columns in `schema` and cast them to their declared types. NaN and unparsable values become null."""

    def cast_field(field: StructField) -> Column:
        column = F.col(field.name)
        if field.dataType == NUMBER:
            return F.nanvl(column.try_cast("double"), F.lit(None)).alias(field.name)
        if field.dataType == df.schema[field.name].dataType:
            return column
        if field.dataType == INTEGER:
            # Spreadsheets and pandas write integers as '3.0' when the column contains nulls.
            column = F.regexp_replace(column.cast("string"), r"\.0*$", "")
        return column.try_cast(field.dataType.simpleString()).alias(field.name)

    return df.select(*map(cast_field, schema))


def read_export(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the export `<data_dir>/<name>.parquet` with its declared schema, without cleaning it."""
    schema = EXPORT_SCHEMAS[name]
    return conform_to_schema(
        spark.read.schema(schema).parquet(f"{data_dir}/{name}.parquet"), schema
    )


def _null_if_missing(name: str) -> Column:
    column = F.col("`" + name.replace("`", "``") + "`")
    return F.when(~column.isin("", *NULL_MARKERS), column)


def parse_csv_columns(
    raw_df: DataFrame, schema: StructType, source_name: str
) -> DataFrame:
    """Parse raw CSV string columns according to `schema`, converting null markers to null."""
    require_columns(raw_df, schema.names, source_name)
    return conform_to_schema(
        raw_df.select(*map(_null_if_missing, schema.names)).toDF(*schema.names), schema
    )


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV file or directory, matching columns by header name. Missing columns or ragged rows raise an error."""
    return parse_csv_columns(read_records(spark, path).as_text(), schema, path)


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV export, inferring a column as long or double if all its non-null values match that type.

    Spark's schema inference supports only one null marker, so a single `NA` would make a numeric column a string.
    """
    raw_df = read_records(spark, path).as_text()
    columns = list(map(_null_if_missing, raw_df.columns))

    def infer_type(column: Column) -> Column:
        type_checks = {
            "long": column.rlike(_INTEGER_PATTERN)
            & column.try_cast("long").isNotNull(),
            "double": column.rlike(_NUMBER_PATTERN),
        }
        candidate_types = [
            F.when(F.count_if(check) == F.count(column), dtype)
            for dtype, check in type_checks.items()
        ]
        return F.coalesce(*candidate_types, F.lit("string"))

    dtypes = raw_df.agg(*map(infer_type, columns)).first()
    return raw_df.select(
        *(column.cast(dtype) for column, dtype in zip(columns, dtypes))
    ).toDF(*raw_df.columns)


def write_csv(df: DataFrame, path: str, compressed: bool = False) -> None:
    """Write a DataFrame of any size to a new directory of CSV files with headers, optionally gzip-compressed."""
    writer = df.write.options(**_GZIP_WRITE_OPTIONS) if compressed else df.write
    writer.csv(path, **CSV_OPTIONS)
