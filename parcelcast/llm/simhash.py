"""Near-duplicate detection with SimHash, joining fingerprints on the anchor points of a covering code.

Every bit string is within the covering radius of some codeword, its home anchor. Any string within a threshold of it
is therefore within radius plus threshold of that anchor. Each fingerprint is replicated to every anchor in that range,
as a build row at its home anchor and a probe row elsewhere. Each anchor then compares all its rows against its build
rows (Afrati et al., 2014). No matching pair is missed.

A single code over all 64 bits would replicate each fingerprint tens of thousands of times, so the code is applied to
each half instead: two fingerprints within Hamming distance four differ by at most two bits in the low half or at most
one in the high half. This takes 188 replicas, distributed over 2^28 anchors.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations, repeat
from operator import xor

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from parcelcast.llm.arrays import (
    iter_batch_slices,
    run_start_mask,
    sizes_to_segment_ids,
    concat_ranges,
    run_offsets,
)
from parcelcast.llm.components import connected_components, contract_local_components
from parcelcast.llm.documents import (
    document_key,
    wrap_with_document_key,
    salted_left_join,
    sanitize_text,
)
from parcelcast.llm.tasks import apply_text_udf, ship_library
from parcelcast.scratch import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
MAX_BUILD_ROWS_PER_CELL = 1024

# The anchors are the Hamming code of length 31 with one free bit: the words whose set bit positions XOR to zero.
_HALF_BITS = 32
_COVERING_RADIUS = 1
_SYNDROME_MASKS = [
    sum(1 << bit for bit in range(_HALF_BITS) if bit >> parity_bit & 1)
    for parity_bit in range(5)
]
_MAX_SUPPORTED_DISTANCE = 8
_COMPARISON_BATCH_SIZE = 1 << 19


def _compute_simhash(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64)
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return np.packbits(bit_counts > len(hashes) // 2).tobytes()


def simhash_fingerprint(
    spark: SparkSession, text: Column, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Compute the 64-bit SimHash: the bits that are set in over half of the XXH64 hashes of the text's shingles.

    ASCII letters are lowercased first. A text with fewer than `shingle_words` words is a single shingle, and a text
    with no words has fingerprint zero.
    """

    def fingerprints(texts: pa.Array) -> pa.Array:
        packed = b"".join(
            _compute_simhash(text, shingle_words)
            for text in texts.cast(pa.large_binary()).to_pylist()
        )
        return pa.array(np.frombuffer(packed, np.int64))

    return apply_text_udf(spark, fingerprints, text, "long")


def _build_anchor_masks(spark: SparkSession, max_distance: int) -> DataFrame:
    """Build the XOR masks that reach every anchor in range, keyed by half and syndrome (6,018 rows at distance four)."""
    thresholds = (max_distance // 2, (max_distance - 1) // 2)
    mask_rows = [
        (
            half,
            reduce(xor, bits, 0),
            sum(1 << bit for bit in bits),
            int(len(bits) > _COVERING_RADIUS or bits == (0,)),
        )
        for half, threshold in enumerate(thresholds)
        if threshold >= 0
        for num_flips in range(_COVERING_RADIUS + threshold + 1)
        for bits in combinations(range(_HALF_BITS), num_flips)
    ]
    return spark.createDataFrame(
        pa.table(list(zip(*mask_rows)), ["half", "syndrome", "flips", "visiting"])
    )


def _replicate_to_anchors(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    low = F.col("fingerprint").bitwiseAND((1 << _HALF_BITS) - 1)
    high = F.shiftrightunsigned("fingerprint", _HALF_BITS)
    word = F.col("word")
    syndrome = sum(
        F.bit_count(word.bitwiseAND(mask)) % 2 * (1 << parity_bit)
        for parity_bit, mask in enumerate(_SYNDROME_MASKS)
    )
    anchor = F.col("half").cast("long") * (1 << _HALF_BITS) + word.bitwiseXOR(
        F.col("flips")
    )
    return (
        fingerprints.select(
            "fingerprint", F.posexplode(F.array(low, high)).alias("half", "word")
        )
        .withColumn("syndrome", syndrome)
        .join(
            F.broadcast(_build_anchor_masks(fingerprints.sparkSession, max_distance)),
            ["half", "syndrome"],
        )
        .select(anchor.alias("anchor"), "visiting", "fingerprint")
    )


def _assign_cells(replicas: DataFrame, build_rows_per_cell: int) -> DataFrame:
    """Partition replicas by cell and sort them by `seat`: twice the cell id, plus one for probe rows.

    Each anchor is one cell, unless it has too many build rows and is salted into several. Each build row is then
    assigned to one of those cells, and every row probes all of them.
    """
    is_home_anchor = F.col("visiting") == 0
    cell_counts = (
        replicas.filter(is_home_anchor)
        .groupBy("anchor")
        .agg(F.ceil(F.count("*") / build_rows_per_cell).alias("cells"))
    )
    num_cells = F.coalesce("cells", F.lit(1))
    is_build_row = is_home_anchor & (
        F.col("part") == F.pmod(F.xxhash64("fingerprint"), num_cells)
    )
    cell_id = F.shiftleft("part", _HALF_BITS + 1) + F.col("anchor")
    return (
        replicas.join(
            materialize(cell_counts.filter(F.col("cells") > 1)), "anchor", "left"
        )
        .withColumn("part", F.explode(F.sequence(F.lit(0), num_cells - 1)))
        .select(
            (2 * cell_id + (~is_build_row).cast("int")).alias("seat"), "fingerprint"
        )
        .repartition(F.shiftright("seat", 1))
        .sortWithinPartitions("seat")
    )


def _compare_in_cells(
    max_distance: int, seated: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compare streamed rows against their cell's build rows, reducing edges to a spanning forest before yielding."""
    sort_keys = fingerprints = np.empty(0, np.int64)
    edges = [np.empty((2, 0), np.int64)]
    num_buffered = 0
    for batch in seated:
        sort_keys = np.append(sort_keys, batch["seat"])
        fingerprints = np.append(fingerprints, batch["fingerprint"])
        cell_offsets = run_offsets(run_start_mask(sort_keys >> 1))
        build_counts = np.add.reduceat(1 - sort_keys % 2, cell_offsets[:-1])
        cell_idx = sizes_to_segment_ids(np.diff(cell_offsets))
        for batch_slice in iter_batch_slices(
            build_counts[cell_idx], _COMPARISON_BATCH_SIZE
        ):
            build_side = fingerprints[
                concat_ranges(
                    cell_offsets[cell_idx[batch_slice]],
                    build_counts[cell_idx[batch_slice]],
                )
            ]
            probe_side = np.repeat(
                fingerprints[batch_slice], build_counts[cell_idx[batch_slice]]
            )
            is_match = (build_side < probe_side) & (
                np.bitwise_count((build_side ^ probe_side).view(np.uint64))
                <= max_distance
            )
            edges.append(np.stack([probe_side[is_match], build_side[is_match]]))
            if (
                num_buffered := num_buffered + edges[-1].shape[1]
            ) > _COMPARISON_BATCH_SIZE:
                yield pa.record_batch(
                    list(contract_local_components(np.hstack(edges))), ["high", "low"]
                )
                edges, num_buffered = edges[:1], 0
        carryover = slice(cell_offsets[-2], cell_offsets[-2] + build_counts[-1])
        sort_keys = sort_keys[carryover]
        fingerprints = fingerprints[carryover]
    yield pa.record_batch(
        list(contract_local_components(np.hstack(edges))), ["high", "low"]
    )


def find_near_duplicate_edges(
    fingerprints: DataFrame,
    max_distance: int,
    build_rows_per_cell: int = MAX_BUILD_ROWS_PER_CELL,
) -> DataFrame:
    """Return edges between distinct fingerprints that give the same components as all pairs within `max_distance` bits."""
    if not 0 <= max_distance <= _MAX_SUPPORTED_DISTANCE:
        raise ValueError(f"max_distance must be from 0 to {_MAX_SUPPORTED_DISTANCE}")
    spark = fingerprints.sparkSession
    ship_library(spark)
    # Fingerprints are tiny before replication, so set the partition count explicitly to prevent coalescing.
    repartitioned = fingerprints.repartition(
        int(spark.conf.get("spark.sql.shuffle.partitions")), "fingerprint"
    )
    cell_rows = _assign_cells(
        _replicate_to_anchors(repartitioned, max_distance), build_rows_per_cell
    )
    return cell_rows.mapInArrow(
        partial(_compare_in_cells, max_distance), "high long, low long"
    )


def _cluster_documents(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return each document's `fingerprint`, each fingerprint's `root`, and each root's representative (`leader`)."""
    fingerprints = simhash_fingerprint(
        docs.sparkSession, sanitize_text(), shingle_words
    )
    fingerprints = materialize(
        docs.select(document_key().alias("identity"), fingerprints.alias("fingerprint"))
    )
    sort_key = F.struct(F.col("identity.doc_id").isNull().alias("unnamed"), "identity")
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )
    roots = connected_components(
        find_near_duplicate_edges(distinct.select("fingerprint"), max_distance)
    ).toDF("fingerprint", "root")
    members = distinct.join(roots, "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    return (
        fingerprints,
        members,
        members.groupBy("root").agg(F.min("first")["identity"].alias("leader")),
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each input row's `doc_id`, `fingerprint` and `component_id`, the smallest id in its connected component.

    Null, empty and blank texts have fingerprint zero and are matched like any other. Documents with a null id are
    included; a group with only null ids has a null `component_id`. Other columns are ignored. Fingerprints are
    deduplicated before the search, so exact duplicates add no search cost.
    """
    fingerprints, members, representatives = _cluster_documents(
        docs, shingle_words, max_distance
    )
    representative_lookup = salted_left_join(
        members, representatives, ["root"], F.col("fingerprint")
    ).select("fingerprint", "leader")
    return salted_left_join(
        fingerprints, representative_lookup, ["fingerprint"], F.col("identity")
    ).select(
        "identity.doc_id", "fingerprint", F.col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row with the smallest id from each group of `near_duplicate_groups`, preserving all columns."""
    *_, representatives = _cluster_documents(docs, shingle_words, max_distance)
    row_number = F.row_number().over(
        Window.partitionBy("identity").orderBy(F.hash(F.col("row").cast("string")))
    )
    unique_docs = (
        wrap_with_document_key(docs)
        .withColumn("repeat", row_number)
        .filter(F.col("repeat") == 1)
    )
    return unique_docs.join(
        representatives, F.col("identity") == F.col("leader"), "left_semi"
    ).select("row.*")
