"""Encode text to the same token ids as the `tokenizers` library, at a fraction of the cost."""

import json
import re
from array import array
from functools import cached_property

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

from parcelcast.llm.arrays import sizes_to_offsets, concat_ranges
from parcelcast.llm.vocabulary import ChunkCache, split_into_chunks

# Byte-level BPE pre-tokenization: splits text into words, and merges never cross word boundaries.
_PRETOKENIZER_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Short chunks of Latin, Greek and Cyrillic text and punctuation, which all Unicode versions classify identically.
_PLAIN_CHUNK_PATTERN = (
    r"[\t-\r -~\u00a1-\u024f\u0391-\u03a1\u03a3-\u0481\u2010-\u2027]{1,256}"
)


def _build_byte_decoder() -> dict[int, int]:
    """Map vocabulary code points to bytes. Printable Latin-1 bytes map to themselves; the rest use U+0100 onward."""
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    non_printable = [byte for byte in range(256) if byte not in printable]
    return dict(zip(printable, printable)) | dict(enumerate(non_printable, 256))


class TokenEncoder(ChunkCache):
    """Encodes each distinct chunk once, using `tiktoken` (same merges) for plain chunks and `tokenizers` as a fallback."""

    def __init__(self, vocabulary: str):
        super().__init__()
        self._vocabulary = vocabulary
        config = json.loads(vocabulary)
        token_to_id = config["model"]["vocab"]
        byte_decoder = _build_byte_decoder()
        merged_tokens = [
            "".join(pair).replace(" ", "") for pair in config["model"]["merges"]
        ]
        tokens = [*map(chr, byte_decoder), *merged_tokens]
        self._ranks = {
            token.translate(byte_decoder).encode("latin-1"): token_to_id[token]
            for token in tokens
        }
        # `tiktoken` uses token ids as merge ranks, so it can only be used if ids ascend in merge order.
        fallback_patterns = [
            re.escape(token["content"]) for token in config["added_tokens"]
        ]
        fallback_patterns += (
            [""]
            if merged_tokens != sorted(set(merged_tokens), key=token_to_id.get)
            else []
        )
        self._plain = re.compile(
            "".join(f"(?!.*{pattern})" for pattern in fallback_patterns)
            + _PLAIN_CHUNK_PATTERN,
            re.DOTALL,
        )

    @cached_property
    def _encoders(self) -> tuple[tiktoken.Encoding, Tokenizer]:
        fast_encoder = tiktoken.Encoding(
            "plain",
            pat_str=_PRETOKENIZER_PATTERN,
            mergeable_ranks=self._ranks,
            special_tokens={},
        )
        return fast_encoder, Tokenizer.from_str(self._vocabulary)

    def compute(self, chunks: list[str]) -> list[bytes]:
        (fast_encoder, fallback_encoder), is_plain = (
            self._encoders,
            self._plain.fullmatch,
        )
        encoded = (
            (
                fast_encoder.encode_ordinary(chunk)
                if is_plain(chunk)
                else fallback_encoder.encode(chunk, add_special_tokens=False).ids
            )
            for chunk in chunks
        )
        return [array("I", ids).tobytes() for ids in encoded]

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated little-endian uint32 token ids, with `end_id` after each text, and the count per text."""
        chunks = split_into_chunks(texts)
        encoded = [*self.look_up(chunks.distinct), array("I", [end_id]).tobytes()]
        chunk_token_ids = np.frombuffer(b"".join(encoded), np.uintc)
        sequence = np.insert(chunks.sequence, chunks.bounds[1:], -1)
        sizes = np.fromiter(map(len, encoded), np.int64) // chunk_token_ids.itemsize
        ids = chunk_token_ids.astype("<u4")[
            concat_ranges(sizes_to_offsets(sizes)[:-1][sequence], sizes[sequence])
        ]
        return ids, np.diff(
            sizes_to_offsets(sizes[sequence])[chunks.bounds + np.arange(len(texts) + 1)]
        )
