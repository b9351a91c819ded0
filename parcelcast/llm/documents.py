"""Helpers for the document schema shared by all operators: an integer `doc_id` and a `text`, both nullable."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NUM_FOLDS = 5
NUM_SALTS = 1024


def sanitize_text(column: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings and invalid UTF-8 bytes replaced by U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def document_key() -> Column:
    """Build a non-null key that distinguishes documents even with null or reused ids. Duplicate rows share a key."""
    # Cast to the type of a materialized key so that joining the two needs no extra shuffle.
    return F.struct("doc_id", F.xxhash64("text")).cast(
        "struct<doc_id: long, text_hash: long>"
    )


def in_fold(fold: int) -> Column:
    """Check whether the CRC-32 of `doc_id` as a string, modulo `NUM_FOLDS`, equals `fold`. Null ids are in no fold."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % NUM_FOLDS
    ).eqNullSafe(fold)


def quoted_col(column: str) -> Column:
    """Reference a column by its literal name, which may contain dots or backticks."""
    return F.col("`" + column.replace("`", "``") + "`")


def wrap_with_document_key(docs: DataFrame) -> DataFrame:
    """Return the document key as `identity`, nesting all input columns in `row` to avoid column name collisions."""
    return docs.select(document_key().alias("identity"), F.struct("*").alias("row"))


def clean_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return one binary `label` per `doc_id`. Null ids and labels are dropped; conflicting labels resolve to 1."""
    valid_labels = labels.filter(
        F.col("doc_id").isNotNull() & F.col(label_col).isNotNull()
    )
    return valid_labels.groupBy("doc_id").agg(
        F.max((F.col(label_col).cast("int") > 0).cast("int")).alias("label")
    )


def salted_left_join(
    df: DataFrame, lookup: DataFrame, join_keys: Sequence[str], salt_by: Column
) -> DataFrame:
    """Left join `df` to `lookup`, salting to avoid skew. `lookup` must have unique, non-null join keys.

    Rows are salted by a hash of `salt_by`, and each lookup row is replicated only for salts that occur with its key.
    """
    salted = df.withColumn("salt", F.pmod(F.xxhash64(salt_by), F.lit(NUM_SALTS)))
    salted_lookup = (
        salted.select(*join_keys, "salt").distinct().join(lookup, list(join_keys))
    )
    return salted.join(salted_lookup, [*join_keys, "salt"], "left").drop("salt")
