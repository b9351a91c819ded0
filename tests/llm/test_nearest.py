"""Check branch-and-bound top-k inner product search against brute-force scoring."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from parcelcast.llm import nearest, queries
from parcelcast.llm.__main__ import main
from parcelcast.llm.definitions import TOP_INNER_PRODUCTS_SQL
from parcelcast.llm.nearest import quantize_embeddings, top_inner_products
from tests.llm.corpus import to_sorted_tuples, with_conflicting_columns
from tests.support import assert_same_rows, to_pandas_df, run_duckdb_sql, table


def make_quantised_vectors(spark, rows):
    return quantize_embeddings(
        with_conflicting_columns(
            table(spark, "vec_id long, embedding array<double>", *rows)
        )
    )


@pytest.mark.parametrize("block_components", [nearest.BLOCK_COMPONENTS, 4000])
def test_search_is_exact_with_ties_and_varying_norms(spark, block_components):
    rng = np.random.default_rng(0)
    embeddings = rng.normal(size=(2600, 50)) * rng.uniform(0.01, 2, (2600, 1))
    embeddings[::3], embeddings[1::50] = embeddings[0], 0
    quantized = np.floor(1024 * embeddings).astype(int)
    expected = []
    for query_id in range(1, 2600, 10):
        scores = quantized @ quantized[query_id]
        top_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")[:11].tolist()
            if vec_id != query_id
        ][:10]
        expected += [
            (query_id, rank, vec_id, int(scores[vec_id]))
            for rank, vec_id in enumerate(top_ids, start=1)
        ]
    vectors_df = make_quantised_vectors(spark, enumerate(embeddings.tolist()))
    actual_df = top_inner_products(
        vectors_df.where(F.col("vec_id") % 10 == 1),
        vectors_df,
        block_components=block_components,
    )
    assert to_sorted_tuples(actual_df) == to_sorted_tuples(expected)


def test_search_handles_edge_case_vectors(spark):
    invalid_rows = [
        (5, None),
        (6, [1.0, None]),
        (7, [math.nan, 1.0]),
        (8, [-math.inf, 1.0]),
        (None, [9.0, 9.0]),
    ]
    vectors_df = make_quantised_vectors(
        spark,
        [
            *[(1, [1.0, -0.0001])] * 2,
            *[(2, [2.0])] * 2,
            (3, []),
            (4, [-1e6, 1e6]),
            *invalid_rows,
        ],
    )
    actual_df = top_inner_products(
        vectors_df.where(F.col("vec_id").isin(1, 5, 6, 7, 8)), vectors_df
    )
    assert to_sorted_tuples(actual_df) == [
        (1, 1, 2, 2**21),
        (1, 2, 2, 2**21),
        (1, 3, 3, 0),
        (1, 4, 4, -1025 * 1024 * 10**6),
    ]


def test_returns_no_matches_with_fewer_than_two_vectors(spark):
    empty_df = make_quantised_vectors(spark, [])
    single_df = make_quantised_vectors(spark, [(0, [1.0])])
    assert all(
        top_inner_products(*inputs).isEmpty()
        for inputs in (
            (empty_df, empty_df),
            (single_df, empty_df),
            (single_df, single_df),
        )
    )


def test_raises_on_int64_score_overflow(spark):
    vectors_df = make_quantised_vectors(spark, [(0, [1e9]), (1, [1e9])])
    with pytest.raises(Exception, match="64 bits"):
        top_inner_products(vectors_df, vectors_df).collect()


def test_job_matches_reference_sql(spark, sample_dir):
    assert_same_rows(
        to_pandas_df(queries.exact_top_k_search(spark, sample_dir)),
        run_duckdb_sql(sample_dir, TOP_INNER_PRODUCTS_SQL),
    )


def test_job_runs_from_command_line(spark, tmp_path):
    embeddings_df = table(
        spark, "vec_id long, embedding array<float>", (0, [1]), (1, [2])
    )
    embeddings_df.write.parquet(f"{tmp_path}/embeddings.parquet")
    main(["exact_top_k_search", f"--data={tmp_path}", f"--save={tmp_path}/found"])
    assert spark.read.parquet(f"{tmp_path}/found").collect() == [(0, 1, 1, 2**21)]
