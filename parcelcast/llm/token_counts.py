"""Compute byte-level BPE token counts by counting merges instead of generating token ids."""

import json
import re
from functools import cached_property
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from parcelcast.llm.arrays import sizes_to_offsets
from parcelcast.llm.documents import sanitize_text
from parcelcast.llm.tasks import apply_text_udf
from parcelcast.llm.vocabulary import (
    CHUNKING_BATCH_BYTES,
    ChunkCache,
    split_into_chunks,
    read_vocabulary,
)


def count_merges(word: str, ranks: dict[tuple[str, str], int]) -> int:
    """Count the BPE merges in a word, merging the lowest-ranked adjacent pair first and the leftmost on ties.

    Symbols are stored in a linked list and candidate pairs in a heap, so a word of n symbols takes O(n log n) steps.
    Stale heap entries, whose pair has changed since they were pushed, no longer match their rank and are skipped.
    """
    get_rank = ranks.get
    heap = [
        (rank, left)
        for left, rank in enumerate(map(get_rank, pairwise(word)))
        if rank is not None
    ]
    heapify(heap)
    # The trailing None is a sentinel for both ends of the list, since index -1 also points to it.
    symbols = [*word, None]
    prev_idx = list(range(-1, len(word)))
    next_idx = list(range(1, len(word) + 1))
    num_merges = 0
    while heap:
        rank, left = heappop(heap)
        right = next_idx[left]
        if get_rank((symbols[left], symbols[right])) != rank:
            continue
        merged = symbols[left] = symbols[left] + symbols[right]
        symbols[right] = None
        successor = next_idx[left] = next_idx[right]
        prev_idx[successor] = left
        num_merges += 1
        if (rank := get_rank((symbols[prev_idx[left]], merged))) is not None:
            heappush(heap, (rank, prev_idx[left]))
        if (rank := get_rank((merged, symbols[successor]))) is not None:
            heappush(heap, (rank, left))
    return num_merges


class TokenCounter(ChunkCache):
    def __init__(self, vocabulary: str):
        super().__init__()
        config = json.loads(vocabulary)
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in config["model"]["merges"]
        )
        self._ranks = {tuple(pair): rank for rank, pair in enumerate(pairs)}
        special_tokens = sorted(
            (token["content"] for token in config["added_tokens"]),
            key=len,
            reverse=True,
        )
        self._specials = re.compile("|".join(map(re.escape, special_tokens)) or "(?!)")

    @cached_property
    def _words_of(self):
        """Pre-tokenizer that splits text into the words within which BPE merges, with one character per byte."""
        return ByteLevel(add_prefix_space=False).pre_tokenize_str

    def _count(self, chunk: str) -> int:
        segments = self._specials.split(chunk)
        num_tokens = len(segments) - 1
        for segment in segments:
            for word, _ in self._words_of(segment):
                num_tokens += len(word) - count_merges(word, self._ranks)
        return num_tokens

    def compute(self, chunks: list[str]) -> list[int]:
        return list(map(self._count, chunks))

    def count(self, texts: pa.Array) -> np.ndarray:
        chunks = split_into_chunks(texts)
        counts = np.array(self.look_up(chunks.distinct), np.int64)
        return np.diff(sizes_to_offsets(counts[chunks.sequence])[chunks.bounds])


def with_token_counts(docs: DataFrame, vocabulary_path: str | None = None) -> DataFrame:
    """Add `n_bytes` and `n_tokens` for each row's full text, replacing any existing columns with those names.

    Counts match the `tokenizers` library with `add_special_tokens=False`: a special token that appears in the text
    counts as one token. Null and empty texts have zero tokens. Rows are processed independently, with no shuffle.
    """
    spark = docs.sparkSession
    counter = spark.sparkContext.broadcast(
        TokenCounter(read_vocabulary(vocabulary_path))
    )

    def count_tokens(texts: pa.Array) -> pa.Array:
        return pa.array(counter.value.count(texts))

    return docs.withColumns(
        {
            "n_bytes": F.octet_length(sanitize_text()).cast("long"),
            "n_tokens": apply_text_udf(
                spark, count_tokens, sanitize_text(), "long", CHUNKING_BATCH_BYTES
            ),
        }
    )
