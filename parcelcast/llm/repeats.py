"""Exact substring deduplication across documents by merging Burrows-Wheeler transforms (BWTs).

A window is any `min_bytes` consecutive bytes of a text. A global merge over the corpus would cost a shuffle per
refinement pass, so suffixes are first partitioned into small merge groups that co-locate equal windows:

1. Hash-partition documents into blocks. Compute each window's minimizer: the minimum hash of a half-window inside it.
2. Count minimizers across blocks. A minimizer found in only one document cannot be part of a duplicate. Assign each of
   the others a home segment, one of the text segments that contain it, so that a shared passage is shuffled as a unit.
3. Build one shard per block and merge group: the BWT of the block's passages whose home segment maps to that group.
4. Merge the shards of each group. Suffixes with a common prefix of a full window form an interval, in which all but
   those with the smallest document id are duplicates.
5. Very frequent passages are salted across several groups, so compare those groups' first occurrences.

Hashes are only used for partitioning; duplicates are detected on the actual bytes. The texts are shuffled once.
"""

from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from parcelcast.llm import bwt
from parcelcast.llm.arrays import (
    iter_batch_slices,
    sizes_to_offsets,
    run_start_mask,
    find_in_sorted,
    flatten_bytes,
    sizes_to_segment_ids,
    pack_binary,
    concat_ranges,
    run_offsets,
    splitmix64,
    unpack_binary,
)
from parcelcast.llm.documents import quoted_col, sanitize_text
from parcelcast.llm.tasks import ship_library
from parcelcast.scratch import materialize

MIN_BYTES = 50

_WORD_BYTES = 8
_SEGMENT_SIZE = 2048
_ROW_OVERHEAD = 32
_HASH_BATCH_SIZE = 1 << 15
_MAX_ID = np.iinfo(np.int64).max

_OCCURRENCES_SCHEMA = (
    "bucket long, block long, tags binary, stretches binary, uses binary, shared binary"
)
_ASSIGNMENTS_SCHEMA = "block long, minimizers binary, homes binary, salt_bits binary"
_SHARDS_SCHEMA = "merge_group long, preceding binary, passages binary"
_MATCHES_SCHEMA = "block long, key long, rank long, spans binary, unsettled binary"
_DEDUP_RESULT_SCHEMA = "n_bytes long, n_removed long, spans array<struct<start: long, stop: long>>, kept binary"
_SPAN_DTYPE = np.dtype([("start", "i4"), ("stop", "i4")])
_PASSAGE_DTYPE = np.dtype(
    [
        ("block", "i8"),
        ("key", "i8"),
        ("rank", "i8"),
        ("start", "i4"),
        ("size", "i4"),
        ("salted", "?"),
    ]
)


@dataclass(frozen=True)
class PartitionConfig:
    """Partitioning settings. They bound per-task memory and do not affect the result."""

    block_bytes: int = 4 << 20
    # Corpus bytes per merge group. Only shared passages are actually sent to a group.
    group_bytes: int = 256 << 10
    # Skew threshold: a minimizer with more occurrences than this is salted across several groups.
    crowd: int = 256


def _compute_minimizers(data: np.ndarray, window: int) -> np.ndarray:
    """Return, for each window of `data`, the minimum hash among its substrings of about half its length."""
    words = (
        np.ndarray(len(data) - _WORD_BYTES + 1, "<u8", data, strides=1)
        * 0x9E3779B97F4A7C15
    )
    words ^= words >> 29
    hashes = words
    extra_words = max(window // (2 * _WORD_BYTES) - 1, 0)
    for word_idx in range(1, extra_words + 1):
        hashes = (
            hashes[:-_WORD_BYTES] * 0xD6E8FEB86659FD93 + words[word_idx * _WORD_BYTES :]
        )
    num_candidates = window - (extra_words + 1) * _WORD_BYTES + 1
    covered = 1
    while covered < num_candidates:
        step = min(covered, num_candidates - covered)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        covered = covered + step
    return hashes


class _DocumentBlock:
    """A block's distinct documents, concatenated, and their runs of windows that share a minimizer and a segment."""

    def __init__(self, docs: pa.Table, window: int, buckets: int):
        self.number = docs["block"][0].as_py()
        self.keys, rows = np.unique(docs["key"].to_numpy(), return_index=True)
        self.ranks = docs["rank"].to_numpy()[rows]
        self.data, self.bounds = flatten_bytes(docs["text"].take(rows))

        boundaries = np.concatenate(
            [
                self.bounds,
                self.bounds - window + 1,
                np.arange(0, len(self.data), _SEGMENT_SIZE),
            ]
        )
        boundaries = np.unique(boundaries)
        num_windows = max(len(self.data) - window + 1, 0)
        starts = [np.empty(0, np.int64)]
        minima = [np.empty(0, np.uint64)]
        for offset in range(0, num_windows, _HASH_BATCH_SIZE):
            min_hashes = _compute_minimizers(
                self.data[offset : offset + _HASH_BATCH_SIZE + window - 1], window
            )
            is_run_start = run_start_mask(min_hashes)
            is_run_start[
                boundaries[
                    slice(
                        *np.searchsorted(boundaries, [offset, offset + len(min_hashes)])
                    )
                ]
                - offset
            ] = True
            starts.append(offset + np.flatnonzero(is_run_start))
            minima.append(min_hashes[starts[-1] - offset])

        starts = np.concatenate(starts)
        doc_idx = sizes_to_segment_ids(np.diff(np.searchsorted(starts, self.bounds)))
        in_bounds = starts + window <= self.bounds[doc_idx + 1]
        self.starts = starts[in_bounds]
        self.stops = np.append(starts, num_windows)[1:][in_bounds]
        self.docs = doc_idx[in_bounds]
        # The upper 32 bits of a minimizer are its bucket; the lower 32 bits are its tag within the bucket.
        self.minimizers = (
            splitmix64(np.concatenate(minima)[in_bounds]) % (buckets << 32)
        ).astype(np.int64)


def _hash_segment_ids(
    block_ids: np.ndarray | int, segment_ids: np.ndarray
) -> np.ndarray:
    return splitmix64((block_ids << 32) + segment_ids.astype(np.int64) + 1).astype(
        np.uint32
    )


@dataclass(frozen=True)
class _Search:
    """Executor-side steps of the duplicate search. Each processes one block, bucket or merge group."""

    window: int
    blocks: int
    groups: int
    crowd: int

    def sightings(self, docs: pa.Table) -> pa.Table:
        """Return the block's distinct minimizers by bucket, with first segment, frequency and a multi-document flag."""
        block = _DocumentBlock(docs, self.window, self.blocks)
        order = np.argsort(block.minimizers)
        run_starts = np.flatnonzero(run_start_mask(block.minimizers[order]))
        minimizers = block.minimizers[order[run_starts]]
        doc_idx = block.docs[order]
        counts = np.add.reduceat(
            1 + (block.stops - block.starts)[order] // self.window, run_starts
        )
        segment_ids = (
            np.minimum.reduceat(block.starts[order], run_starts) // _SEGMENT_SIZE
        )
        offsets = run_offsets(run_start_mask(minimizers >> 32))
        return pa.table(
            {
                "bucket": minimizers[offsets[:-1]] >> 32,
                "block": np.full(len(offsets) - 1, block.number),
                "tags": pack_binary(minimizers.astype(np.uint32), offsets),
                "stretches": pack_binary(segment_ids.astype(np.uint16), offsets),
                "uses": pack_binary(counts.astype(np.uint32), offsets),
                "shared": pack_binary(
                    np.minimum.reduceat(doc_idx, run_starts)
                    < np.maximum.reduceat(doc_idx, run_starts),
                    offsets,
                ),
            }
        )

    def homes(self, occurrences: pa.Table) -> pa.Table:
        """Assign each of the bucket's shared minimizers a home segment and a salt bit count, grouped by block."""
        tags, sizes = unpack_binary(occurrences["tags"], np.uint32)
        order = np.sort(
            tags.astype(np.uint64) << 32 | np.arange(len(tags), dtype=np.uint64)
        ).astype(np.uint32)
        offsets = run_offsets(run_start_mask(tags[order]))
        run_starts = offsets[:-1]
        block_counts = np.diff(offsets)
        minimizer_ids = np.empty(len(tags), np.intp)
        minimizer_ids[order] = sizes_to_segment_ids(block_counts)

        block_ids = np.repeat(occurrences["block"].to_numpy(), sizes)
        home_segments = np.minimum.reduceat(
            _hash_segment_ids(
                block_ids, unpack_binary(occurrences["stretches"], np.uint16)[0]
            )[order],
            run_starts,
        )
        counts = np.add.reduceat(
            unpack_binary(occurrences["uses"], np.uint32)[0][order],
            run_starts,
            dtype=np.int64,
        )
        is_shared = (block_counts > 1) | unpack_binary(occurrences["shared"], np.bool_)[
            0
        ][order[run_starts]]

        shared_idx = np.flatnonzero(is_shared[minimizer_ids])
        shared_minimizer_ids = minimizer_ids[shared_idx]
        offsets = run_offsets(run_start_mask(block_ids[shared_idx]))
        salt_bits = np.ceil(
            np.log2(np.maximum(counts[shared_minimizer_ids] / self.crowd, 1))
        )
        return pa.table(
            {
                "block": block_ids[shared_idx[offsets[:-1]]],
                "minimizers": pack_binary(
                    occurrences["bucket"][0].as_py() << 32
                    | tags[shared_idx].astype(np.int64),
                    offsets,
                ),
                "homes": pack_binary(home_segments[shared_minimizer_ids], offsets),
                "salt_bits": pack_binary(salt_bits.astype(np.uint8), offsets),
            }
        )

    def _passages(
        self, block: _DocumentBlock, assignments: pa.Table
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the merge group, block offset and metadata of the block's shared passages, sorted by group."""
        shared_minimizers = unpack_binary(assignments["minimizers"], np.int64)[0]
        order = np.argsort(shared_minimizers)
        runs, match_idx = find_in_sorted(shared_minimizers[order], block.minimizers)
        starts = block.starts[runs]
        stops = block.stops[runs]
        home_segments = unpack_binary(assignments["homes"], np.uint32)[0][
            order[match_idx]
        ].astype(np.int64)
        num_salts = 1 << unpack_binary(assignments["salt_bits"], np.uint8)[0][
            order[match_idx]
        ].astype(np.int64)
        salt = _hash_segment_ids(block.number, starts // _SEGMENT_SIZE) % num_salts
        groups = (splitmix64(salt << 32 | home_segments) % self.groups).astype(np.int64)

        is_passage_start = (
            run_start_mask(groups)
            | run_start_mask(num_salts > 1)
            | run_start_mask(starts // _SEGMENT_SIZE)
            | (starts != np.roll(stops, 1))
        )
        offsets = run_offsets(is_passage_start)
        group_order = np.argsort(groups[offsets[:-1]], kind="stable")
        first_run = offsets[:-1][group_order]
        last_run = offsets[1:][group_order] - 1
        doc_idx = block.docs[runs[first_run]]
        passages = np.empty(len(first_run), _PASSAGE_DTYPE)
        passages["block"], passages["key"], passages["rank"] = (
            block.number,
            block.keys[doc_idx],
            block.ranks[doc_idx],
        )
        passages["start"] = starts[first_run] - block.bounds[doc_idx]
        passages["size"] = stops[last_run] - starts[first_run] + self.window
        passages["salted"] = num_salts[first_run] > 1
        return groups[first_run], starts[first_run], passages

    def shards(self, docs: pa.Table, assignments: pa.Table) -> pa.Table:
        """Build BWT shards from the block's shared passages, split by merge group."""
        block = _DocumentBlock(docs, self.window, self.blocks)
        groups, starts, passages = self._passages(block, assignments)
        # UTF-8 never uses the byte 255, so adding one frees zero for the end symbol.
        shifted = np.append(block.data, np.uint8(0)) + 1
        is_shard_start = run_start_mask(groups)
        transforms = [np.empty(0, np.uint8)]
        for batch_slice in iter_batch_slices(passages["size"], bwt.MAX_SYMBOLS):
            is_shard_start[batch_slice.start] = True
            offsets = sizes_to_offsets(passages["size"][batch_slice])
            symbols = shifted[
                concat_ranges(starts[batch_slice], passages["size"][batch_slice])
            ]
            symbols[offsets[1:] - 1] = bwt.END_SYMBOL
            transforms.append(
                bwt.transform(
                    symbols, np.diff(offsets[run_offsets(is_shard_start[batch_slice])])
                )
            )
        shard_offsets = run_offsets(is_shard_start)
        return pa.table(
            {
                "merge_group": groups[shard_offsets[:-1]],
                "preceding": pack_binary(
                    np.concatenate(transforms),
                    sizes_to_offsets(passages["size"])[shard_offsets],
                ),
                "passages": pack_binary(passages, shard_offsets),
            }
        )

    def findings(self, shards: pa.Table) -> pa.Table:
        """Merge a group's shards and return a row for each passage's duplicate spans and each of its unresolved windows.

        A salted window's first occurrence in this group is unresolved, because another group may have an earlier one.
        """
        passages = unpack_binary(shards["passages"], _PASSAGE_DTYPE)[0]
        sizes = passages["size"]
        is_salted = passages["salted"]
        bwt_shards = bwt.BwtShards(*unpack_binary(shards["preceding"], np.uint8), sizes)
        suffixes, lcp = bwt_shards.merge(self.window)
        offsets = sizes_to_offsets(sizes)
        passage_ids = sizes_to_segment_ids(sizes)
        interval_ids = np.empty(len(suffixes), np.intp)
        interval_ids[suffixes] = np.cumsum(lcp < self.window) - 1
        ranks = np.repeat(passages["rank"], sizes)
        is_duplicate = (
            ranks
            > np.minimum.reduceat(ranks[suffixes], np.flatnonzero(lcp < self.window))[
                interval_ids
            ]
        )

        run_starts, run_stops = (
            np.flatnonzero(np.diff(is_duplicate, prepend=False)).reshape(-1, 2).T
        )
        unresolved = concat_ranges(
            offsets[:-1][is_salted], sizes[is_salted] - self.window
        )
        unresolved = unresolved[~is_duplicate[unresolved]]
        starts = np.append(run_starts, unresolved)
        stops = np.append(run_stops - 1, unresolved) + self.window
        row_keys = passage_ids[starts] << 32 | np.where(
            is_duplicate[starts], 0, 1 + interval_ids[starts]
        )
        order = np.argsort(row_keys, kind="stable")
        starts = starts[order]
        stops = stops[order]
        row_offsets = run_offsets(run_start_mask(row_keys[order]))

        first_starts = starts[row_offsets[:-1]]
        shift = (passages["start"] - offsets[:-1])[passage_ids[starts]]
        windows = np.lib.stride_tricks.sliding_window_view(
            bwt_shards.symbols, self.window
        )[first_starts]
        return pa.table(
            {
                **{
                    name: passages[name][passage_ids[first_starts]]
                    for name in ("block", "key", "rank")
                },
                "spans": pack_binary(
                    np.rec.fromarrays([starts + shift, stops + shift], _SPAN_DTYPE),
                    row_offsets,
                ),
                "unsettled": pc.if_else(
                    is_duplicate[first_starts],
                    None,
                    pack_binary(windows, np.arange(len(row_offsets)) * self.window),
                ),
            }
        )


def _find_duplicate_spans(blocks: DataFrame, search: _Search) -> DataFrame:
    """Return `block`, `key` and the packed, possibly overlapping `spans` that also occur in an earlier document."""
    occurrences = blocks.groupBy("block").applyInArrow(
        lambda docs: search.sightings(docs), _OCCURRENCES_SCHEMA
    )
    assignments = occurrences.groupBy("bucket").applyInArrow(
        lambda bucket: search.homes(bucket), _ASSIGNMENTS_SCHEMA
    )
    shards = (
        blocks.groupBy("block")
        .cogroup(assignments.groupBy("block"))
        .applyInArrow(
            lambda docs, block_assignments: search.shards(docs, block_assignments),
            _SHARDS_SCHEMA,
        )
    )
    matches = shards.groupBy("merge_group").applyInArrow(
        lambda group: search.findings(group), _MATCHES_SCHEMA
    )
    is_resolved = F.col("unsettled").isNull()
    window_spec = Window.partitionBy("unsettled", F.when(is_resolved, F.col("key")))
    return (
        matches.withColumn("first_rank", F.min("rank").over(window_spec))
        .where(is_resolved | (F.col("rank") > F.col("first_rank")))
        .select("block", "key", "spans")
    )


def _deduplicate_block(
    docs: pa.Table, matches: pa.Table, align_to_chars: bool
) -> dict[str, object]:
    (data, offsets), keys = flatten_bytes(docs["text"]), docs["key"].to_numpy()
    spans, sizes = unpack_binary(matches["spans"], _SPAN_DTYPE)
    span_keys = np.repeat(matches["key"].to_numpy(), sizes)
    order = np.lexsort((spans["start"], span_keys))
    first_span_idx = np.searchsorted(span_keys, keys, sorter=order)
    counts = np.searchsorted(span_keys, keys, "right", sorter=order) - first_span_idx
    spans = spans[order[concat_ranges(first_span_idx, counts)]]
    rows = sizes_to_segment_ids(counts)
    starts = offsets[rows] + spans["start"]
    stops = np.maximum.accumulate(offsets[rows] + spans["stop"])
    if align_to_chars:
        is_continuation_byte = np.append(data & 0xC0 == 0x80, False)
        for _ in range(3):
            starts = starts - is_continuation_byte[starts]
            stops = stops + is_continuation_byte[stops]

    runs = run_offsets(run_start_mask(rows) | (starts > np.roll(stops, 1)))
    rows = rows[runs[:-1]]
    starts = starts[runs[:-1]]
    stops = stops[runs[1:] - 1]
    num_removed = np.bincount(rows, stops - starts, len(keys)).astype(np.int64)
    range_sizes = np.diff(
        np.column_stack([starts, stops]).ravel(), prepend=0, append=len(data)
    )
    relative_spans = pa.StructArray.from_arrays(
        [starts - offsets[rows], stops - offsets[rows]], ["start", "stop"]
    )
    return {
        "row": docs["row"],
        "n_bytes": np.diff(offsets),
        "n_removed": num_removed,
        "spans": pa.ListArray.from_arrays(
            sizes_to_offsets(np.bincount(rows, minlength=len(keys))), relative_spans
        ),
        "kept": pack_binary(
            data[np.repeat(np.arange(len(range_sizes)) % 2 == 0, range_sizes)],
            sizes_to_offsets(np.diff(offsets) - num_removed),
        ),
    }


def _partition_into_blocks(
    docs: DataFrame, passthrough_cols: list, min_bytes: int, config: PartitionConfig
) -> tuple[DataFrame, _Search]:
    key = F.xxhash64("doc_id", "text")
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + _ROW_OVERHEAD
    key_sizes = docs.groupBy(key).agg(
        F.sum(size).alias("bytes"), (F.sum(size) - F.max(size)).alias("repeated")
    )
    total_bytes, max_duplicate_bytes = (
        value or 1 for value in key_sizes.agg(F.sum("bytes"), F.max("repeated")).first()
    )
    num_groups = ceil(total_bytes / config.group_bytes)
    num_cores = docs.sparkSession.sparkContext.defaultParallelism
    search = _Search(
        min_bytes,
        max(ceil(total_bytes / config.block_bytes), min(num_groups, 4 * num_cores)),
        num_groups,
        config.crowd,
    )
    blocks = docs.select(
        F.pmod(F.hash("doc_id", "text"), F.lit(search.blocks))
        .cast("long")
        .alias("block"),
        key.alias("key"),
        F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_ID)).alias("rank"),
        sanitize_text().alias("text"),
        F.struct(*passthrough_cols).alias("row"),
    )
    if max_duplicate_bytes > config.block_bytes:
        # Identical rows hash to one block, so partition by row position, which is only stable once materialized.
        block_by_position = F.pmod(
            F.xxhash64(F.monotonically_increasing_id()), F.lit(search.blocks)
        )
        blocks = materialize(blocks.withColumn("block", block_by_position))
    return blocks, search


def _deduplicate_spans(
    docs: DataFrame,
    passthrough_cols: list,
    min_bytes: int,
    align_to_chars: bool,
    config: PartitionConfig,
) -> DataFrame:
    """Return the result columns of `deduplicate_substrings`, with `passthrough_cols` in the `row` struct."""
    if min_bytes < _WORD_BYTES:
        raise ValueError(f"min_bytes must be at least {_WORD_BYTES}")
    ship_library(docs.sparkSession)
    blocks, search = _partition_into_blocks(docs, passthrough_cols, min_bytes, config)
    spans = _find_duplicate_spans(blocks, search)
    schema = StructType(
        [blocks.schema["row"], *StructType.fromDDL(_DEDUP_RESULT_SCHEMA)]
    )
    arrow_schema = to_arrow_schema(schema)

    def remove_spans(block: pa.Table, block_spans: pa.Table) -> pa.Table:
        return pa.table(_deduplicate_block(block, block_spans, align_to_chars)).cast(
            arrow_schema
        )

    return (
        blocks.groupBy("block")
        .cogroup(spans.groupBy("block"))
        .applyInArrow(remove_spans, schema)
    )


def deduplicate_substrings(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    config: PartitionConfig = PartitionConfig(),
) -> DataFrame:
    """Remove every substring of `min_bytes` bytes that also occurs in a document with a smaller id.

    Returns one row per input row: `doc_id`, `n_bytes`, `n_removed`, the maximal removed `spans` (byte offsets, stop
    exclusive) and the `kept` bytes, which may contain partial characters. Matching is done on the original input, so
    the first document to contain a passage retains it, and repetition within a single document is not removed.

    Null text is treated as empty. Rows with equal ids are not deduplicated against each other, and null ids sort last.
    Tasks load whole texts, so memory use grows with the longest one. Other columns are ignored.
    """
    deduplicated = _deduplicate_spans(docs, [F.col("doc_id")], min_bytes, False, config)
    return deduplicated.select("row.doc_id", "n_bytes", "n_removed", "spans", "kept")


def remove_duplicate_substrings(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    config: PartitionConfig = PartitionConfig(),
) -> DataFrame:
    """Deduplicate `text` as in `deduplicate_substrings`, preserving all columns and widening spans to whole characters.

    Documents whose text is removed entirely are dropped, while those that were already empty or null are unchanged.
    If an `n_chars` column exists, it is recomputed for rows whose text changed.
    """
    aliases = {
        name: f"column_{i}" for i, name in enumerate(docs.columns) if name != "text"
    }
    passthrough_cols = [
        F.col("text").isNotNull().alias("has_text"),
        *(quoted_col(name).alias(alias) for name, alias in aliases.items()),
    ]
    is_unchanged = F.col("n_removed") == 0
    text = F.when(F.col("row.has_text"), F.col("kept").cast("string"))
    columns = {name: F.col(f"row.{alias}") for name, alias in aliases.items()} | {
        "text": text
    }
    if "n_chars" in columns:
        length = F.char_length(text).cast(docs.schema["n_chars"].dataType)
        columns["n_chars"] = F.when(is_unchanged, columns["n_chars"]).otherwise(length)
    return (
        _deduplicate_spans(docs, passthrough_cols, min_bytes, True, config)
        .where(is_unchanged | (F.col("n_removed") < F.col("n_bytes")))
        .select(*(columns[name].alias(name) for name in docs.columns))
    )
