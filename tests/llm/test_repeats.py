"""Check Burrows-Wheeler transform (BWT) merging and substring deduplication against brute-force references."""

import hashlib
import random
import re
from itertools import chain, pairwise
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from parcelcast.llm import bwt, queries
from parcelcast.llm.repeats import (
    PartitionConfig,
    deduplicate_substrings,
    remove_duplicate_substrings,
)
from tests.llm.corpus import (
    Document,
    make_documents_df,
    to_sorted_tuples,
    edge_case_documents,
    generate_text,
)
from tests.support import table

SHARDS_STRATEGY = st.lists(
    st.lists(st.text("ab", max_size=24), min_size=1, max_size=4), min_size=1, max_size=4
)


def remove_repeats_brute_force(rows: list[Document], width: int = 50) -> list[tuple]:
    def sliding_windows(text: bytes):
        return (
            text[offset : offset + width] for offset in range(len(text) - width + 1)
        )

    encoded = [
        (doc_id, (doc_id is None, doc_id or 0), (text or "").encode())
        for doc_id, text in rows
    ]
    min_rank_by_window, results = {}, []
    for _, rank, text in sorted(encoded, key=lambda row: row[1], reverse=True):
        min_rank_by_window.update(dict.fromkeys(sliding_windows(text), rank))
    for doc_id, rank, text in encoded:
        duplicate_mask = bytearray(len(text))
        for offset, window in enumerate(sliding_windows(text)):
            if min_rank_by_window[window] < rank:
                duplicate_mask[offset : offset + width] = b"\1" * width
        deduped = bytes(
            byte for byte, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )
        results.append(
            (
                doc_id,
                len(text),
                sum(duplicate_mask),
                [run.span() for run in re.finditer(b"\1+", duplicate_mask)],
                deduped,
            )
        )
    return to_sorted_tuples(results)


def remove_repeats_with_spark(spark, rows: list[Document], *dedup_args) -> list[tuple]:
    results = deduplicate_substrings(
        make_documents_df(spark, rows), *dedup_args
    ).collect()
    return to_sorted_tuples(
        (*row[:3], list(map(tuple, row.spans)), bytes(row.kept)) for row in results
    )


@settings(deadline=None, database=None)
@given(SHARDS_STRATEGY, st.integers(1, 30))
def test_merge_builds_suffix_and_lcp_arrays(shards, depth):
    text = "".join(f"{string}\0" for string in chain.from_iterable(shards)).encode()
    shard_sizes = np.array([sum(map(len, shard)) + len(shard) for shard in shards])
    string_sizes = np.array([len(string) + 1 for string in chain.from_iterable(shards)])
    bwt_shards = bwt.BwtShards(
        bwt.transform(np.frombuffer(text, np.uint8), shard_sizes),
        shard_sizes,
        string_sizes,
    )
    suffix_array, lcp_array = bwt_shards.merge(depth)
    prefixes = [text[offset : text.index(0, offset)][:depth] for offset in suffix_array]
    assert bwt_shards.symbols.tobytes() == text and sorted(suffix_array) == list(
        range(len(text))
    )
    assert prefixes == sorted(prefixes)
    assert list(lcp_array) == [
        0,
        *(len(commonprefix(pair)) for pair in pairwise(prefixes)),
    ]


@pytest.mark.parametrize(
    ("width", "layout"),
    [
        (50, PartitionConfig()),
        (50, PartitionConfig(block_bytes=30_000, group_bytes=9000, crowd=2)),
        (13, PartitionConfig(50_000, 20_000, 5)),
    ],
    ids=["defaults", "salted", "short"],
)
def test_dedup_matches_brute_force_on_overlapping_excerpts_and_edge_cases(
    spark, width, layout
):
    rng = random.Random(3)
    source = generate_text("source", 1500)
    boilerplate = generate_text("boilerplate", 14)

    def make_text_with_excerpts(doc_id: int) -> str:
        starts = (rng.randrange(len(source)) for _ in range(3))
        excerpts = [
            source[start : start + rng.choice([30, 45, 49, 50, 51, 90, 3000])]
            for start in starts
        ]
        return generate_text(doc_id, 5).join(
            [*excerpts, boilerplate, "ab" * (doc_id % 60), "a" * doc_id]
        )

    rows = [
        (doc_id, make_text_with_excerpts(doc_id)) for doc_id in range(120)
    ] + edge_case_documents()
    assert remove_repeats_with_spark(
        spark, rows, width, layout
    ) == remove_repeats_brute_force(rows, width)


def test_duplicate_requires_50_matching_bytes_in_one_earlier_document(spark):
    text = "".join(map(chr, range(48, 108)))
    rows = [
        (1, text[:30]),
        (2, text[30:]),
        (3, text),
        (4, f"<{text[:49]}>"),
        (5, f"!{text[5:55]}!"),
        (6, "xy" * 99),
    ]
    assert [row[2] for row in remove_repeats_with_spark(spark, rows)] == [
        0,
        0,
        0,
        0,
        50,
        0,
    ]


def test_duplicate_rows_do_not_skew_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    rows = [
        (1, generate_text(1, 30)),
        *[(2, generate_text(1, 60))] * 300,
        (3, generate_text(1, 90)),
    ]
    layout = PartitionConfig(10_000, 10_000, 20)
    assert remove_repeats_with_spark(
        spark, rows, 50, layout
    ) == remove_repeats_brute_force(rows)
    partition_counts = (
        deduplicate_substrings(make_documents_df(spark, rows), 50, layout)
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    )
    assert max(count for _, count in partition_counts) < len(rows) / 2


def test_replaces_invalid_utf8_before_dedup(spark):
    # Intentionally invalid UTF-8.
    docs_df = table(
        spark, "doc_id long, text binary", (1, b"\xff" * 20), (2, b"\xff" * 20)
    )
    deduped_df = deduplicate_substrings(
        docs_df.withColumn("text", F.col("text").cast("string"))
    )
    assert to_sorted_tuples(deduped_df.select("n_bytes", "n_removed")) == [
        (60, 0),
        (60, 60),
    ]


def test_dedup_preserves_columns_and_character_boundaries_and_drops_emptied_documents(
    spark,
):
    shared = generate_text("shared", 30)
    docs_df = make_documents_df(
        spark,
        [
            (1, f"é{shared}é"),
            (2, f"kept ©{shared}è too"),
            (3, shared),
            (4, None),
            (5, ""),
        ],
    )
    docs_df = docs_df.withColumn("n_chars", F.lit(7).cast("long"))
    deduped_df = remove_duplicate_substrings(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    expected = [(1, f"é{shared}é", 7), (2, "kept  too", 9), (4, None, 7), (5, "", 7)]
    assert to_sorted_tuples(deduped_df.select("doc_id", "text", "n_chars")) == expected
    assert to_sorted_tuples(deduped_df.drop("text", "n_chars")) == to_sorted_tuples(
        docs_df.filter("doc_id != 3").drop("text", "n_chars")
    )


def test_dedup_handles_empty_input_and_null_text(spark):
    assert remove_repeats_with_spark(spark, []) == []
    assert remove_repeats_with_spark(spark, [(1, None)]) == [(1, 0, 0, [], b"")]


def test_job_hashes_deduplicated_text(spark, sample_dir):
    rows = (
        queries.read_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (*row[:3], len(row[3]), hashlib.sha256(row[4]).hexdigest())
        for row in remove_repeats_brute_force(rows)
    ]
    digests_df = queries.suffix_array_dedup(spark, sample_dir)
    assert to_sorted_tuples(digests_df) == to_sorted_tuples(expected)
    assert (
        digests_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("ReusedExchange")
        == 2
    )
