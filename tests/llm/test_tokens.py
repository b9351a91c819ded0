"""Check token counts and IDs against the tokenizer library, and sequence packing against a naive reference."""

import json
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from parcelcast.llm import queries, vocabulary
from parcelcast.llm.packing import (
    assemble_sequences,
    best_two_fit,
    pack_documents,
    assign_pieces_to_sequences,
    tokenize_into_pieces,
)
from parcelcast.llm.token_counts import TokenCounter, with_token_counts
from parcelcast.llm.token_ids import TokenEncoder
from tests.llm.corpus import (
    make_documents_df,
    to_sorted_tuples,
    edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import table

EDGE_CASE_STRINGS = [
    *" \n\t\x1c\x85\xa0\N{EM SPACE}\N{IDEOGRAPHIC SPACE}'à",
    "  ",
    "'s",
    "aaa",
    "12",
    "<|endoftext|>",
]
TEXT_STRATEGY = st.lists(
    st.sampled_from(EDGE_CASE_STRINGS) | st.text(max_size=3), max_size=12
).map("".join)


@pytest.fixture(scope="module")
def counter(tokenizer) -> TokenCounter:
    return TokenCounter(vocabulary.read_vocabulary())


@pytest.fixture(scope="module")
def encoder(tokenizer) -> TokenEncoder:
    return TokenEncoder(vocabulary.read_vocabulary())


@pytest.fixture(scope="module")
def ids_of(tokenizer):
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(deadline=None, database=None, max_examples=500)
@given(texts=st.lists(TEXT_STRATEGY, min_size=1, max_size=4))
def test_counts_and_ids_match_tokenizer_library(counter, encoder, ids_of, texts):
    expected = list(map(ids_of, texts))
    ids, sizes = encoder.encode(pa.array(texts), end_id=7)
    assert (
        counter.count(pa.array(texts)).tolist()
        == (sizes - 1).tolist()
        == list(map(len, expected))
    )
    assert ids.tolist() == [token for tokens in expected for token in (*tokens, 7)]


def test_counts_are_correct_when_cache_is_full(counter, ids_of, monkeypatch):
    monkeypatch.setattr(vocabulary, "_REMEMBERED_CHUNKS", 20)
    for text in (generate_text(i, 15 * i) for i in range(6)):
        assert counter.count(pa.array([text])).tolist() == [len(ids_of(text))]


def test_rejects_unsupported_tokenizer_config(tokenizer, tmp_path):
    lowercase_config = json.loads(tokenizer.to_str()) | {
        "normalizer": {"type": "Lowercase"}
    }
    (tmp_path / "lowering.json").write_text(json.dumps(lowercase_config))
    with pytest.raises(ValueError, match="plain byte-level"):
        vocabulary.read_vocabulary(f"{tmp_path}/lowering.json")


def test_counts_tokens_in_edge_case_documents(spark, ids_of):
    counts_df = with_token_counts(
        make_documents_df(spark, edge_case_documents())
    ).select("doc_id", "n_bytes", "n_tokens")
    expected = [
        (doc_id, len((text or "").encode()), len(ids_of(text)))
        for doc_id, text in edge_case_documents()
    ]
    assert to_sorted_tuples(counts_df) == to_sorted_tuples(expected)
    assert with_token_counts(make_documents_df(spark, [])).isEmpty()


def test_token_count_job_flags_long_documents(spark, sample_dir, ids_of):
    rows = queries.read_table(spark, sample_dir, "documents").collect()
    expected = [
        (
            row.doc_id,
            len(row.text.encode()),
            count := len(ids_of(row.text)),
            count > 512,
        )
        for row in rows
    ]
    assert to_sorted_tuples(
        queries.token_counts(spark, sample_dir)
    ) == to_sorted_tuples(expected)


def reference_bin_packing(lengths: list[int], capacity: int) -> list[list[int]]:
    remaining, bins = sorted(lengths, reverse=True), []
    while remaining:
        current_bin = []
        for length in list(remaining):
            if sum(current_bin) + length <= capacity:
                current_bin.append(length)
                remaining.remove(length)
        swap_candidates = [
            pair
            for pair in combinations(remaining, 2)
            if current_bin[-1] < sum(pair) <= capacity - sum(current_bin[:-1])
        ]
        if len(current_bin) > 1 and swap_candidates:
            pair = max(swap_candidates, key=lambda pair: (sum(pair), min(pair)))
            remaining = sorted(
                (Counter([*remaining, current_bin.pop()]) - Counter(pair)).elements(),
                reverse=True,
            )
            current_bin += pair
        bins.append(sorted(current_bin))
    return bins


def planned_bin_packing(lengths: list[int], capacity: int) -> list[list[int]]:
    plan = best_two_fit(Counter(lengths), capacity)
    return [
        sorted(pattern.elements()) for pattern, n_bins in plan for _ in range(n_bins)
    ]


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.integers(1, 24) | st.sampled_from([5, 7, 9, 10]), max_size=60))
def test_packing_plan_matches_reference(lengths):
    assert planned_bin_packing(lengths, 24) == reference_bin_packing(lengths, 24)


def test_pair_swap_uses_fewer_sequences_than_greedy_packing():
    assert planned_bin_packing([4, 4, 3, 3, 3, 3], 10) == [[3, 3, 4], [3, 3, 4]]


def assert_packed(layout, rows, tokenize, capacity: int) -> None:
    expected, sequences = [], defaultdict(list)
    for doc_id, text in rows:
        ids = np.array([*tokenize(text), 0], "<u4")
        starts = [0, *range(len(ids) % capacity or capacity, len(ids), capacity)]
        pieces = enumerate(zip(starts, np.split(ids, starts[1:])))
        expected += [
            (doc_id, index, start, len(piece), zlib.crc32(piece))
            for index, (start, piece) in pieces
        ]
    assert to_sorted_tuples(row[:5] for row in layout) == to_sorted_tuples(expected)
    for row in sorted(layout, key=lambda row: row.offset):
        sequences[row.sequence_id].append(row)
    for pieces in sequences.values():
        *offsets, total = accumulate((piece.length for piece in pieces), initial=0)
        assert [piece.offset for piece in pieces] == offsets and total <= capacity
    assert len(sequences) <= 1.01 * sum(row.length for row in layout) / capacity + 2


def test_packs_edge_case_documents(spark, ids_of):
    variable_length_rows = [
        (doc_id, generate_text(doc_id, doc_id)) for doc_id in range(3, 90)
    ]
    rows = [
        *edge_case_documents(),
        (1, " a" * 127),
        (2, " a" * 128),
        *variable_length_rows,
    ]
    assert_packed(
        pack_documents(make_documents_df(spark, rows), 128).collect(), rows, ids_of, 128
    )
    assert pack_documents(make_documents_df(spark, [])).isEmpty()


def test_packing_job_is_near_optimal(spark, sample_dir, ids_of):
    rows = (
        queries.read_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert_packed(
        queries.best_fit_packing(spark, sample_dir).collect(), rows, ids_of, 2048
    )


def test_sequences_decode_to_original_documents(spark, tokenizer):
    texts = {doc_id: generate_text(doc_id, doc_id) for doc_id in range(20)}
    decoded = {}
    for row in assemble_sequences(
        assign_pieces_to_sequences(
            tokenize_into_pieces(make_documents_df(spark, texts.items()), 64), 64
        )
    ).collect():
        pieces = np.split(np.frombuffer(row.ids, "<u4"), row.offsets[1:])
        decoded |= {
            doc_id: tokenizer.decode(ids[:-1].tolist())
            for doc_id, ids in zip(row.doc_ids, pieces)
        }
    assert decoded == texts


def test_sequence_assignment_preserves_columns_and_rejects_invalid_lengths(spark):
    assigned_df = assign_pieces_to_sequences(
        with_conflicting_columns(table(spark, "id long", (1,), (1,))).withColumn(
            "length", F.lit(5)
        ),
        10,
    )
    assert to_sorted_tuples(assigned_df.select("salt", "sequence_id", "offset")) == [
        ("salt", 0, 0),
        ("salt", 0, 5),
    ]
    with pytest.raises(ValueError, match="from 1 to 10"):
        assign_pieces_to_sequences(table(spark, "length long", (11,), (None,)), 10)
