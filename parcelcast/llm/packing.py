"""Pack tokenized documents into training sequences using best-two-fit bin packing (Friesen and Langston, 1991).

Pieces of equal length are interchangeable, so packing is planned on the length histogram, which has at most `capacity`
entries regardless of corpus size. Pieces are then ranked in parallel within each length and joined to their slots. The
result matches a single best-two-fit run over the whole corpus, with no wasted space at partition boundaries.
"""

from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelcast.llm.arrays import (
    sizes_to_offsets,
    sizes_to_segment_ids,
    pack_binary,
    concat_ranges,
)
from parcelcast.llm.documents import NUM_SALTS, sanitize_text
from parcelcast.llm.tasks import ship_library, iter_text_batches
from parcelcast.llm.token_ids import TokenEncoder
from parcelcast.llm.vocabulary import CHUNKING_BATCH_BYTES, read_vocabulary
from parcelcast.scratch import materialize

MAX_SEQUENCE_LENGTH = 2048
EOS_TOKEN_ID = 0

_SLOT_COLUMNS = [
    "length",
    "first_rank",
    "per_sequence",
    "sequences",
    "first_sequence",
    "first_offset",
]
_LAYOUT_COLUMNS = ["doc_id", "piece", "start", "length", "ids_crc32"]
# Maps each per-sequence array column to the per-piece column it is collected from.
_ARRAY_SOURCE_COLUMNS = {
    "doc_ids": "doc_id",
    "offsets": "offset",
    "pieces": "piece",
    "starts": "start",
}


def tokenize_into_pieces(
    docs: DataFrame,
    capacity: int = MAX_SEQUENCE_LENGTH,
    vocabulary_path: str | None = None,
    eos_token_id: int = EOS_TOKEN_ID,
) -> DataFrame:
    """Tokenize each row, append `eos_token_id`, and return its pieces: `doc_id`, `piece`, `start`, `length` and `ids`.

    `ids` holds little-endian unsigned 32-bit integers. Only documents longer than `capacity` are split, and only the
    first piece may be shorter than `capacity`. Null or empty text produces just the EOS token. Null ids and duplicate
    rows are tokenized normally, and other columns are ignored.
    """
    spark = docs.sparkSession
    ship_library(spark)
    broadcast_encoder = spark.sparkContext.broadcast(
        TokenEncoder(read_vocabulary(vocabulary_path))
    )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_offset = 0
            for texts in iter_text_batches(batch["text"], CHUNKING_BATCH_BYTES):
                token_ids, doc_lengths = broadcast_encoder.value.encode(
                    texts, eos_token_id
                )
                piece_counts = -(-doc_lengths // capacity)
                doc_idx = sizes_to_segment_ids(piece_counts)
                piece_idx = concat_ranges(np.zeros_like(piece_counts), piece_counts)
                stops = (
                    doc_lengths[doc_idx]
                    - (piece_counts[doc_idx] - 1 - piece_idx) * capacity
                )
                starts = np.maximum(stops - capacity, 0)
                columns = {
                    "piece": piece_idx.astype(np.int32),
                    "start": starts,
                    "length": stops - starts,
                }
                doc_ids = batch["doc_id"].take(row_offset + doc_idx)
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids,
                        **columns,
                        "ids": pack_binary(token_ids, sizes_to_offsets(stops - starts)),
                    }
                )
                row_offset += len(texts)

    texts_df = docs.select(F.col("doc_id").cast("long"), sanitize_text().alias("text"))
    return texts_df.mapInArrow(
        tokenize_partition,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def _find_best_fit_pair(
    remaining_counts: np.ndarray, free_space: int
) -> tuple[int, ...]:
    """Return the two remaining lengths that best fill `free_space`, or `()`. Ties go to the most balanced pair."""
    lengths = np.flatnonzero(remaining_counts[:free_space])
    shorter = lengths[2 * lengths <= free_space][::-1]
    longer = lengths[np.searchsorted(lengths, free_space - shorter, "right") - 1]
    sums = np.where(
        (longer > shorter) | (remaining_counts[shorter] > 1), shorter + longer, 0
    )
    return (
        (int(shorter[sums.argmax()]), int(longer[sums.argmax()])) if sums.any() else ()
    )


def best_two_fit(
    histogram: dict[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Yield each packing pattern (piece counts by length) and the number of consecutive sequences that use it.

    A sequence greedily takes the longest piece that fits until none does. If it then has multiple pieces and free
    space, its shortest piece is replaced by the best-fitting pair of remaining pieces, provided that reduces the waste.
    """
    remaining_counts = np.zeros(capacity + 1, np.int64)
    remaining_counts[list(histogram)] = list(histogram.values())
    while remaining_counts.any():
        pattern, free_space = Counter(), capacity
        while len(
            fitting_lengths := np.flatnonzero(remaining_counts[: free_space + 1])
        ):
            shortest = int(fitting_lengths[-1])
            pattern[shortest] = min(
                int(remaining_counts[shortest]), free_space // shortest
            )
            remaining_counts[shortest] -= pattern[shortest]
            free_space -= shortest * pattern[shortest]

        swapped = (
            pattern.total() > 1
            and sum(
                pair := _find_best_fit_pair(remaining_counts, free_space + shortest)
            )
            > shortest
        )
        if swapped:
            pattern = pattern - Counter([shortest]) + Counter(pair)
            np.add.at(remaining_counts, [shortest, *pair], [1, -1, -1])

        # The pattern repeats while enough pieces remain, including the one that is picked and then swapped out.
        num_repeats = min(
            int(remaining_counts[length] - (swapped and length == shortest)) // n
            for length, n in pattern.items()
        )
        for length, num_pieces in pattern.items():
            remaining_counts[length] -= num_repeats * num_pieces
        yield pattern, 1 + num_repeats


def _build_slot_table(histogram: dict[int, int], capacity: int) -> pa.Table:
    """Map each length's rank ranges to sequence slots. Each pattern nearly exhausts a length, so the table is small."""
    slots, next_rank, sequence_id = [], Counter(), 0
    for pattern, num_sequences in best_two_fit(histogram, capacity):
        offset = 0
        for length, num_pieces in sorted(pattern.items(), reverse=True):
            slots.append(
                (
                    length,
                    next_rank[length],
                    num_pieces,
                    num_sequences,
                    sequence_id,
                    offset,
                )
            )
            next_rank[length] += num_pieces * num_sequences
            offset += num_pieces * length
        sequence_id += num_sequences
    return pa.table(
        list(np.array(slots, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T), _SLOT_COLUMNS
    )


def assign_pieces_to_sequences(
    pieces: DataFrame,
    capacity: int = MAX_SEQUENCE_LENGTH,
    tiebreak_cols: Sequence[str] = ("*",),
) -> DataFrame:
    """Add each piece's `sequence_id` and its `offset` in that sequence, replacing existing columns with those names.

    Only `length`, from 1 to `capacity`, is required. Rows are materialized and shuffled once, so omit `ids` if only the
    layout is needed. Ties in length are broken by a hash of `tiebreak_cols` (the whole row by default), so the result
    does not depend on partitioning.
    """
    tiebreak = F.xxhash64(F.struct(*tiebreak_cols).cast("string"))
    keyed_df = pieces.drop("sequence_id", "offset").select(
        F.struct("*").alias("row"),
        F.col("length").cast("long"),
        tiebreak.alias("tiebreak"),
    )
    salted_df = materialize(
        keyed_df.withColumn("salt", F.pmod("tiebreak", F.lit(NUM_SALTS)))
    )
    histogram = dict(salted_df.groupBy("length").count().limit(capacity + 1).collect())
    if not all(length in range(1, capacity + 1) for length in histogram):
        raise ValueError(f"every length must be from 1 to {capacity}")

    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("salt")
    ) - F.col("count")
    rank_offsets_df = (
        salted_df.groupBy("length", "salt")
        .count()
        .select("length", "salt", rank_offset.alias("earlier"))
    )
    rank = (
        F.col("earlier")
        + F.row_number().over(Window.partitionBy("length", "salt").orderBy("tiebreak"))
        - 1
    )
    slots_df = pieces.sparkSession.createDataFrame(
        _build_slot_table(histogram, capacity)
    )
    relative_rank = F.col("rank") - F.col("first_rank")
    per_sequence = F.col("per_sequence")
    return (
        salted_df.join(rank_offsets_df, ["length", "salt"])
        .withColumn("rank", rank)
        .join(F.broadcast(slots_df), "length")
        .filter(
            (relative_rank >= 0) & (relative_rank < per_sequence * F.col("sequences"))
        )
        .select(
            "row.*",
            (
                F.col("first_sequence")
                + F.call_function("div", relative_rank, per_sequence)
            ).alias("sequence_id"),
            (
                F.col("first_offset") + relative_rank % per_sequence * F.col("length")
            ).alias("offset"),
        )
    )


def assemble_sequences(assigned_df: DataFrame) -> DataFrame:
    """Concatenate assigned pieces from `tokenize_into_pieces` into one row per sequence, with `sequence_id` and `ids`.

    The arrays `doc_ids`, `offsets`, `pieces` and `starts` describe the sequence's pieces, ordered by offset.
    """
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "piece", "start", "ids"))
    )
    # A task rarely holds two pieces of one sequence, so map-side aggregation would only add another sort of all ids.
    return (
        assigned_df.repartition("sequence_id")
        .groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"))
        .select(
            "sequence_id",
            F.aggregate(
                "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            *(
                F.col(f"parts.{field}").alias(name)
                for name, field in _ARRAY_SOURCE_COLUMNS.items()
            ),
        )
    )


def _checksummed_pieces(
    docs: DataFrame, capacity: int, vocabulary_path: str | None
) -> DataFrame:
    return tokenize_into_pieces(docs, capacity, vocabulary_path).withColumn(
        "ids_crc32", F.crc32("ids")
    )


def pack_documents(
    docs: DataFrame,
    capacity: int = MAX_SEQUENCE_LENGTH,
    vocabulary_path: str | None = None,
) -> DataFrame:
    """Return each piece from `tokenize_into_pieces` with its sequence assignment, `ids` and `ids_crc32` checksum."""
    assigned_df = assign_pieces_to_sequences(
        _checksummed_pieces(docs, capacity, vocabulary_path), capacity, _LAYOUT_COLUMNS
    )
    return assigned_df.select(*_LAYOUT_COLUMNS, "sequence_id", "offset", "ids")


def packing_layout(
    docs: DataFrame,
    capacity: int = MAX_SEQUENCE_LENGTH,
    vocabulary_path: str | None = None,
) -> DataFrame:
    """Return the rows of `pack_documents` without `ids`, which avoids materializing and shuffling the token ids."""
    return assign_pieces_to_sequences(
        _checksummed_pieces(docs, capacity, vocabulary_path).select(*_LAYOUT_COLUMNS),
        capacity,
    )


def training_sequences(
    docs: DataFrame,
    capacity: int = MAX_SEQUENCE_LENGTH,
    vocabulary_path: str | None = None,
) -> DataFrame:
    """Return the packed corpus in the `assemble_sequences` format. Full-length pieces skip the second shuffle."""
    assigned_df = pack_documents(docs, capacity, vocabulary_path)
    is_full = F.col("length") == capacity
    singleton_arrays = [
        F.array(field).alias(name) for name, field in _ARRAY_SOURCE_COLUMNS.items()
    ]
    return assemble_sequences(assigned_df.filter(~is_full)).union(
        assigned_df.filter(is_full).select("sequence_id", "ids", *singleton_arrays)
    )
