"""Load byte-level BPE vocabularies and split texts into chunks that can be tokenised independently and cached."""

import json
import os
from abc import ABC, abstractmethod
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from parcelcast.llm.arrays import flatten_bytes

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
CHUNKING_BATCH_BYTES = 2 << 20

_REMEMBERED_CHUNKS = 600_000
_MAX_CACHED_CHUNK_LENGTH = 64


def read_vocabulary(path: str | None = None) -> str:
    """Read and validate a `tokenizers` file and return its JSON text.

    Defaults to the 50k vocabulary in $TOKENIZER_DIR. Executors do not need a copy of the file.
    """
    text = Path(
        path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    ).read_text(encoding="utf-8")
    config = json.loads(text)
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_supported = (
        model.get("type") == "BPE"
        and not any(
            map(
                model.get,
                (
                    "dropout",
                    "continuing_subword_prefix",
                    "end_of_word_suffix",
                    "ignore_merges",
                ),
            )
        )
        and [
            pre_tokenizer.get(key) for key in ("type", "add_prefix_space", "use_regex")
        ]
        == ["ByteLevel", False, True]
        and not any(map(config.get, ("normalizer", "truncation", "padding")))
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in config["added_tokens"]
        )
        and all(
            token["content"].split() == [token["content"]]
            for token in config["added_tokens"]
        )
    )
    if not is_supported:
        raise ValueError("only plain byte-level BPE vocabularies are supported")
    return text


class Chunks(NamedTuple):
    distinct: list[str]
    # `sequence` lists every chunk in order as an index into `distinct`; `bounds` holds each text's offsets in it.
    sequence: np.ndarray
    bounds: np.ndarray


def split_into_chunks(texts: pa.Array) -> Chunks:
    """Split texts where a space or line feed follows a visible character. Tokens never span these boundaries."""
    data, offsets = flatten_bytes(texts)
    separators = np.flatnonzero((data == ord(" ")) | (data == ord("\n")))
    prev1, prev2, prev3 = (data[np.maximum(separators - lag, 0)] for lag in (1, 2, 3))
    # In UTF-8, non-ASCII whitespace is two bytes starting with C2, or three bytes starting with E1, E2 or E3.
    follows_visible = (
        (prev1 > ord(" ")) & (prev2 != 0xC2) & ((prev3 < 0xE1) | (prev3 > 0xE3))
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[separators[follows_visible]] = is_boundary[offsets] = True
    splits = np.flatnonzero(is_boundary)
    chunks = pa.LargeStringArray.from_buffers(
        len(splits) - 1, pa.py_buffer(splits), pa.py_buffer(data)
    ).dictionary_encode()
    distinct = chunks.dictionary.to_numpy(zero_copy_only=False).tolist()
    return Chunks(distinct, chunks.indices.to_numpy(), np.searchsorted(splits, offsets))


class ChunkCache(ABC):
    """A bounded per-worker cache of `compute` results for short chunks. The cache is cleared when full."""

    def __init__(self) -> None:
        self._known: dict[str, object] = {}

    @abstractmethod
    def compute(self, chunks: list[str]) -> list:
        """Return a non-None result for each chunk."""

    def look_up(self, chunks: list[str]) -> list:
        results = list(map(self._known.get, chunks))
        misses = [i for i, result in enumerate(results) if result is None]
        for i, result in zip(misses, self.compute([chunks[i] for i in misses])):
            results[i] = result
        to_cache = misses
        if len(self._known) + len(misses) > _REMEMBERED_CHUNKS:
            self._known.clear()
            to_cache = range(min(len(chunks), _REMEMBERED_CHUNKS))
        self._known.update(
            (chunks[i], results[i])
            for i in to_cache
            if len(chunks[i]) <= _MAX_CACHED_CHUNK_LENGTH
        )
        return results
