"""Small synthetic corpora for tests."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import table

Document = tuple[int | None, str | None]

_SYLLABLES = "ba ke di lo mu sa te ri no fu zé ña".split()
# Column names that the operators use internally.
_CONFLICTING_COLUMNS = """
    block cell count fingerprint hash identity key label length offset piece rank row salt score start tokens vector
""".split()


def generate_text(
    seed: object, word_count: int, syllables: list[str] = _SYLLABLES
) -> str:
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(word_count)
    )


def edge_case_documents() -> list[Document]:
    """Return documents with null, empty, blank, very long and duplicate texts, duplicate rows, and reused or null ids."""
    duplicate_text = generate_text("twice", 40)
    null_id_text = generate_text("unnamed", 40)
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\x0b\x0c "),
        (9004, "One"),
        (9005, generate_text("long", 60_000)),
        (9006, "a" * 5000),
        (9007, "Ünï 日本語 🎉\x00 İ\u00a0x\u2003y \x1c<|endoftext|> it's  42 " * 4),
        *[(9008, duplicate_text)] * 2,
        (9008, generate_text("reused", 40)),
        (9009, duplicate_text),
        (None, duplicate_text),
        *[(None, null_id_text)] * 2,
        (None, None),
        (-5, generate_text("negative", 40)),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns that collide with internal column names or have edge-case names and types."""
    edge_case_columns = {
        "a.b`c": F.lit("2024-01-01 10:00:00").cast("timestamp"),
        "nothing": F.lit(None).cast("string"),
    }
    return df.withColumns(
        {name: F.lit(name) for name in _CONFLICTING_COLUMNS} | edge_case_columns
    )


def make_documents_df(spark: SparkSession, rows: Iterable[Document]) -> DataFrame:
    return with_conflicting_columns(
        table(spark, "doc_id long, text string", *rows).coalesce(3)
    )


def to_sorted_tuples(rows: DataFrame | Iterable) -> list[tuple]:
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )
