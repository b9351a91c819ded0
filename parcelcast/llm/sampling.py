"""Deterministic, size-limited sampling for training classifiers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_HASH_RANGE = 1 << 62


def bounded_sample(
    df: DataFrame, key: Column, row_count: int, max_rows: int
) -> DataFrame:
    """Return up to `max_rows` rows with the lowest key hashes. `row_count` is the number of rows in `df`.

    Prefilters to about twice `max_rows` to limit the input of the single task that selects the final sample.
    """
    key_hash = F.pmod(F.xxhash64(key), F.lit(_HASH_RANGE))
    fraction = min((2 * max_rows + 100) / max(row_count, 1), 1.0)
    return (
        df.filter(key_hash <= int(fraction * _HASH_RANGE))
        .orderBy(key_hash)
        .limit(max_rows)
    )
