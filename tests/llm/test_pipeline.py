"""Check that each pipeline stage handles its injected synthetic cases and leaves other documents unchanged."""

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from parcelcast.llm.packing import MAX_SEQUENCE_LENGTH, EOS_TOKEN_ID, packing_layout
from parcelcast.scratch import materialize
from tests.llm.corpus import (
    make_documents_df,
    to_sorted_tuples,
    edge_case_documents,
    generate_text,
)
from tests.support import table

ITEM = generate_text("item", 25)
PASSAGE = generate_text("passage", 60)
CLEAN_DOCS = [(doc_id, generate_text(doc_id, 300)) for doc_id in range(60)]
TOXIC_DOCS = [
    (doc_id, f"{generate_text(doc_id, 100)} snarfle") for doc_id in range(100, 130)
]
INJECTED_DOCS = [
    (200, CLEAN_DOCS[0][1]),
    (201, f"{CLEAN_DOCS[1][1]} end"),
    (202, f"First:{PASSAGE}!"),
    (203, f"Second;{PASSAGE}?"),
    (204, f"{generate_text('leak', 50)} {ITEM}"),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory, tokenizer) -> str:
    data_dir = tmp_path_factory.mktemp("corpus")
    labels = [(doc_id, int(doc_id >= 100)) for doc_id, _ in CLEAN_DOCS + TOXIC_DOCS]
    tables = {
        "documents": make_documents_df(
            spark, CLEAN_DOCS + TOXIC_DOCS + INJECTED_DOCS + edge_case_documents()
        ).withColumn("n_chars", F.lit(0)),
        "labels": table(spark, "doc_id long, toxic int", *labels),
        "benchmark": table(spark, "item_id long, text string", (0, ITEM)),
    }
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def test_each_stage_transforms_previous_stage_output(spark, folder):
    docs_df = source_df = spark.read.parquet(f"{folder}/documents.parquet")
    dropped_ids = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_df, docs_df = docs_df, materialize(stage(spark, docs_df, folder))
        assert docs_df.dtypes == source_df.dtypes
        dropped_ids[name] = {
            row.doc_id
            for row in input_df.select("doc_id")
            .subtract(docs_df.select("doc_id"))
            .collect()
        }
    assert dropped_ids == {
        "toxicity": set(range(100, 130)),
        "simhash_near_dedup": {200, 201, 9002, 9003, 9009},
        "suffix_array_dedup": set(),
        "benchmark_decontamination": {204},
    }
    texts = dict(docs_df.select("doc_id", "text").collect())
    assert (
        dict([*CLEAN_DOCS, INJECTED_DOCS[2], (203, "Second;?")]).items()
        <= texts.items()
    )
    sequences_df = corpus_pipeline.run(spark, folder)
    packed_df = sequences_df.select(F.inline(F.arrays_zip("doc_ids", "pieces"))).toDF(
        "doc_id", "piece"
    )
    assert to_sorted_tuples(
        packed_df.filter("piece = 0").select("doc_id")
    ) == to_sorted_tuples(docs_df.select("doc_id"))


def test_packing_stage_matches_layout_and_preserves_tokens(spark, folder, tokenizer):
    texts = {
        doc_id: generate_text(doc_id, n_words)
        for doc_id, n_words in enumerate([3000, 2500, 200, 40, 40, 7, 0, 0, 0])
    }
    docs_df = make_documents_df(spark, texts.items())
    actual_layout = []
    pieces_by_doc = {doc_id: {} for doc_id in texts}
    for row in corpus_pipeline.best_fit_packing(spark, docs_df, folder).collect():
        ids = np.frombuffer(row.ids, "<u4")
        assert len(ids) <= MAX_SEQUENCE_LENGTH
        pieces = zip(
            row.doc_ids,
            row.pieces,
            row.starts,
            row.offsets,
            np.split(ids, row.offsets[1:]),
            strict=True,
        )
        for doc_id, piece, start, offset, tokens in pieces:
            actual_layout.append(
                (doc_id, piece, start, len(tokens), row.sequence_id, offset)
            )
            pieces_by_doc[doc_id][piece] = tokens.tolist()
    assert sorted(actual_layout) == sorted(
        packing_layout(docs_df).drop("ids_crc32").collect()
    )
    for doc_id, text in texts.items():
        reassembled = [
            token
            for _, tokens in sorted(pieces_by_doc[doc_id].items())
            for token in tokens
        ]
        assert reassembled == [
            *tokenizer.encode(text, add_special_tokens=False).ids,
            EOS_TOKEN_ID,
        ]


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_each_stage_handles_empty_input(spark, folder, stage):
    assert stage(spark, make_documents_df(spark, []), folder).isEmpty()
