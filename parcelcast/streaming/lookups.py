"""Key lookups in large stored tables, at a cost that scales with batch size rather than table size."""

from functools import reduce
from itertools import batched
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelcast.operators.joins import matching
from parcelcast.scratch import new_scratch_path
from parcelcast.sources.lake import SMALL_PAGE_OPTIONS, cluster_by_key

MAX_PUSHDOWN_KEYS = 4096
KEYS_PER_IN_FILTER = 128
# Only IN lists up to this length are pushed down to Parquet as individual values, which it uses to skip pages.
LOOKUP_SETTINGS = {
    "spark.sql.parquet.pushdown.inFilterThreshold": str(KEYS_PER_IN_FILTER)
}


def materialize_for_lookup(df: DataFrame, key: str) -> DataFrame:
    """Materialize a DataFrame as Parquet clustered by `key`, for use with `lookup_by_keys`."""
    path = new_scratch_path(df.sparkSession, "lookup")
    cluster_by_key(df, key).write.options(**SMALL_PAGE_OPTIONS).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def lookup_by_keys(
    table_df: DataFrame, batch_df: DataFrame, key: str, *extra_keys: str
) -> DataFrame:
    """Return the rows of a key-sorted table that match the keys of a cached batch.

    The batch's keys are pushed down to the scan, which reads only the pages that may contain them. With more than
    `MAX_PUSHDOWN_KEYS` distinct keys, a min/max range filter is pushed down instead. The result is the same either way.
    """
    key_rows = (
        batch_df.select(key).dropna().distinct().limit(MAX_PUSHDOWN_KEYS + 1).collect()
    )
    if len(key_rows) > MAX_PUSHDOWN_KEYS:
        predicate = F.col(key).between(*batch_df.agg(F.min(key), F.max(key)).first())
    else:
        key_chunks = batched(sorted(row[key] for row in key_rows), KEYS_PER_IN_FILTER)
        predicate = reduce(
            or_, (F.col(key).isin(*chunk) for chunk in key_chunks), F.lit(False)
        )
    return matching(table_df.filter(predicate), batch_df, key, *extra_keys)
