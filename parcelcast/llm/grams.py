"""Vectorised hashing of word n-grams and skip-grams over batches of texts."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from parcelcast.llm.arrays import flatten_bytes, sizes_to_segment_ids, splitmix64

HASH_BITS = 40
# Word offsets relative to an n-gram's first word: unigrams, bigrams, trigrams, and bigrams that skip one or two words.
NGRAM_PATTERNS = ((), (1,), (1, 2), (2,), (3,))

_HASH_BASE = 0x9E3779B97F4A7C15
# UTF-8 sequence lengths by lead byte for Latin-1 punctuation, general punctuation and symbols, and emoji.
_SYMBOL_LENGTH_BY_LEAD_BYTE = {0xC2: 2, 0xE2: 3, 0xF0: 4}
_IS_WORD_BYTE = np.array([byte > 127 or chr(byte).isalnum() for byte in range(256)])


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of every word, in order. Words are lowercased runs of letters and digits."""
    data, offsets = flatten_bytes(pc.utf8_lower(texts))
    data = np.insert(data, offsets[1:], 0)
    offsets = offsets + np.arange(len(offsets))
    in_word = _IS_WORD_BYTE[data]
    for lead_byte, length in _SYMBOL_LENGTH_BY_LEAD_BYTE.items():
        in_word[np.flatnonzero(data == lead_byte)[:, None] + np.arange(length)] = False
    starts = np.flatnonzero(np.diff(in_word, prepend=False))[::2]
    # Polynomial hash of the bytes, with exponents shifted so that the result is independent of the word's position.
    powers = np.cumprod(np.full(len(data), _HASH_BASE, np.uint64))
    sums = np.add.reduceat(powers * (data * in_word), starts)
    hashes = (
        sums * powers[len(data) - 1 - starts] * pow(_HASH_BASE, -len(data), 1 << 64)
    )
    return sizes_to_segment_ids(np.diff(np.searchsorted(starts, offsets))), splitmix64(
        hashes
    )


def hash_ngrams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the text indices and `HASH_BITS`-bit n-gram hashes for each pattern. N-grams never span two texts."""
    text_indices, word_hashes = hash_words(texts)
    for pattern in NGRAM_PATTERNS:
        num_ngrams = max(len(word_hashes) - max(pattern, default=0), 0)
        hashes = word_hashes[:num_ngrams]
        for offset in pattern:
            hashes = (
                hashes * _HASH_BASE + offset ^ word_hashes[offset : offset + num_ngrams]
            ) * _HASH_BASE
        within_text = (
            text_indices[:num_ngrams] == text_indices[len(word_hashes) - num_ngrams :]
        )
        yield text_indices[:num_ngrams][within_text], (
            hashes[within_text] >> 64 - HASH_BITS
        ).view(np.int64)
