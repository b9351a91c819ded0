"""Ranking, top-N selection and deterministic sampling."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SEED = 42
_HASH_MODULUS = 1 << 53


def rank_summary(
    summary_df: DataFrame, rank_col: str, *order: Column | str
) -> DataFrame:
    """Add a one-based row number to a small summary, such as one with a row per model, feature or category.

    This sorts in a single task. Use `sequences.with_row_index` for tables that grow with order volume.
    """
    return summary_df.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def top_n(df: DataFrame, n: int, rank_col: str, *order: Column | str) -> DataFrame:
    """Return the top `n` rows of a DataFrame of any size, ranked from 1."""
    return rank_summary(df.orderBy(*order).limit(n), rank_col, *order)


def deterministic_uniform(key: str, salt: str, seed: int = SEED) -> Column:
    """Hash the key to a uniform value in [0, 1) that is stable across retries and repartitioning.

    Different salts produce independent values.
    """
    return (
        F.pmod(F.xxhash64(F.lit(salt), F.lit(seed), key), F.lit(_HASH_MODULUS))
        / _HASH_MODULUS
    )


def seeded_sample(df: DataFrame, key: str, size: int, seed: int = SEED) -> DataFrame:
    """Sample exactly `size` rows uniformly without replacement, or return all rows if there are fewer."""
    return df.orderBy(deterministic_uniform(key, "sample", seed), key).limit(size)
