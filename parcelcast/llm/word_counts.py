"""Exact corpus word counts and the unigram model derived from them."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelcast.llm.arrays import sizes_to_offsets
from parcelcast.llm.documents import sanitize_text
from parcelcast.llm.tasks import ship_library, iter_text_batches
from parcelcast.scratch import materialize

PSEUDO_COUNT = 0.5
SPLIT_BATCH_BYTES = 4 << 20
# End-of-text token. Words are never empty, so it cannot collide with one.
END_TOKEN = ""
END, RARE, _FIRST_WORD = range(3)
_MAX_FREQUENT_WORD_LENGTH = 64


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Lowercase ASCII letters and split on ASCII whitespace. Return the flattened words and each text's offsets."""
    parts = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    is_nonempty = pc.binary_length(parts.flatten()).to_numpy() > 0
    return (
        parts.flatten().filter(is_nonempty),
        sizes_to_offsets(is_nonempty)[parts.offsets.to_numpy()],
    )


def _count_partition_tokens(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rows:
        for texts in iter_text_batches(batch["text"], SPLIT_BATCH_BYTES):
            yield pa.record_batch(
                pc.value_counts(split_words(texts)[0]).flatten(), ["token", "count"]
            )
            yield pa.record_batch(
                [pa.array([END_TOKEN], texts.type), [len(texts)]], ["token", "count"]
            )


def count_tokens(docs: DataFrame) -> DataFrame:
    """Return a materialized table of each distinct `token` and its `count`, including one end token per input row."""
    ship_library(docs.sparkSession)
    partial_counts = docs.select(sanitize_text().alias("text")).mapInArrow(
        _count_partition_tokens, "token string, count long"
    )
    return materialize(
        partial_counts.groupBy("token").agg(F.sum("count").alias("count"))
    )


@dataclass(frozen=True)
class Alphabet:
    """A corpus symbol table: `END`, then `RARE` for all infrequent and unseen words, then each frequent word.

    `masses` are smoothed counts: each distinct token adds a pseudocount of 0.5, and `RARE` gets another for unseen words.
    """

    words: pa.Array
    masses: np.ndarray
    tokens: int

    @classmethod
    def of(cls, counts: DataFrame, min_count: int, min_fraction: float) -> "Alphabet":
        """Build an alphabet from token counts. With at most `1 / min_fraction` words, it is small enough to broadcast."""
        end_count = F.when(F.col("token") == END_TOKEN, F.col("count"))
        totals = counts.agg(F.sum("count"), F.count("*"), F.sum(end_count)).first()
        num_tokens, num_distinct, num_end_tokens = (total or 0 for total in totals)
        is_short = F.octet_length("token").between(1, _MAX_FREQUENT_WORD_LENGTH)
        is_frequent = is_short & (
            F.col("count") >= max(min_count, min_fraction * num_tokens)
        )
        frequent = (
            counts.filter(is_frequent)
            .toArrow()
            .sort_by([("count", "descending"), ("token", "ascending")])
        )
        masses = (
            np.concatenate([[num_end_tokens, 0], frequent["count"].to_numpy()])
            + PSEUDO_COUNT
        )
        masses[RARE] += max(
            num_tokens + PSEUDO_COUNT * (num_distinct + 1) - masses.sum(), 0
        )
        return cls(frequent["token"].combine_chunks(), masses, num_tokens)

    @property
    def total_mass(self) -> float:
        return float(self.masses.sum()) if self.tokens else PSEUDO_COUNT

    @property
    def dtype(self) -> np.dtype:
        return np.min_scalar_type(len(self.masses))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
        """Return the flattened symbol ids, each text's offsets into them, and each text's list of rare words."""
        words, offsets = split_words(texts)
        symbols = (
            pc.index_in(words, self.words).fill_null(RARE - _FIRST_WORD).to_numpy()
            + _FIRST_WORD
        )
        rare_words = pa.ListArray.from_arrays(
            sizes_to_offsets(symbols == RARE)[offsets], words.filter(symbols == RARE)
        )
        return (
            np.insert(symbols.astype(self.dtype), offsets[1:], END),
            offsets + np.arange(len(offsets)),
            rare_words,
        )
