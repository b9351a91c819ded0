"""Holdout accuracy tests for the toxicity and quality classifiers. Toxic text, junk text and sites are synthetic."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from parcelcast.llm import queries
from parcelcast.llm.ftrl import Ftrl
from parcelcast.llm.grams import hash_ngrams
from parcelcast.llm.quality import (
    pool_by_site,
    score_quality,
    parse_site,
    train_quality,
)
from parcelcast.llm.sampling import bounded_sample
from parcelcast.llm.toxicity import (
    ToxicityTrainingConfig,
    drop_toxic,
    train_toxicity,
    with_toxicity,
)
from tests.llm.corpus import (
    make_documents_df,
    to_sorted_tuples,
    edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_by_key, to_pandas_df, table


def make_labels_df(spark, label_column: str, rows):
    edge_case_rows = [(None, 1), (9001, None), (123456, 1)]
    return with_conflicting_columns(
        table(spark, f"doc_id long, {label_column} int", *rows, *edge_case_rows)
    )


def holdout_accuracy_by_label(
    spark, data_dir: str, scored_df, prediction_column: str, label_column: str
):
    holdout_df = queries.read_table(spark, data_dir, "labels").where(
        "crc32(string(doc_id)) % 5 = 0"
    )
    results = to_pandas_df(scored_df.join(holdout_df, "doc_id"))
    return (
        (results[prediction_column] == results[label_column])
        .groupby(results[label_column])
        .mean()
    )


def test_ngrams_ignore_case_punctuation_and_adjacent_texts():
    def get_ngram_hashes(texts: list[str], index: int) -> list[list[int]]:
        return [
            hashes[text_indices == index].tolist()
            for text_indices, hashes in hash_ngrams(pa.array(texts))
        ]

    expected = get_ngram_hashes(["é b c d"], 0)
    assert get_ngram_hashes(["before", "", "“É” — B,c🎉d!", "after"], 2) == expected
    assert (
        list(map(len, expected)) == [4, 3, 2, 2, 1]
        and len(set().union(*expected)) == 12
    )


def test_ftrl_matches_published_update_rule_with_batch_size_one():
    rng = random.Random(0)
    learner = Ftrl(alpha=0.5, l1=0.7, l2=0.2, epochs=2, examples_per_step=1)
    examples = [rng.sample(range(6), rng.randrange(4)) for _ in range(50)]
    linear_terms, squared_grads = [0.0] * 7, [0.0] * 7

    def compute_weight(i: int) -> float:
        l1, l2 = (0.7, 0.2) if i < 6 else (0, 0)
        denominator = (1 + squared_grads[i] ** 0.5) / 0.5 + l2
        return (
            0
            if abs(linear_terms[i]) <= l1
            else (math.copysign(l1, linear_terms[i]) - linear_terms[i]) / denominator
        )

    for features in examples * 2:
        weights = {i: compute_weight(i) for i in (*features, 6)}
        gradient = 1 / (1 + math.exp(-sum(weights.values()))) - (0 in features)
        for i, weight in weights.items():
            linear_terms[i] += (
                gradient
                - ((squared_grads[i] + gradient**2) ** 0.5 - squared_grads[i] ** 0.5)
                / 0.5
                * weight
            )
            squared_grads[i] += gradient**2
    flat_features = np.array(sum(examples, []))
    labels = np.array([0 in features for features in examples])
    weights, bias = learner.fit(
        flat_features, np.array(list(map(len, examples))), labels, 6
    )
    assert [*weights, bias] == pytest.approx(list(map(compute_weight, range(7))))


@pytest.fixture(scope="module")
def insults(spark):
    """Return documents and training labels. Ids 0 and 1 (mod 6) are toxic, the latter detectable only by a skip-gram."""

    def make_text(doc_id: int) -> str:
        phrases = [
            "snarfle",
            f"eat w{doc_id} dirt",
            "eat",
            "dirt",
            "dirt eat",
            "eat w w w w dirt",
        ]
        return f"{generate_text(doc_id, 20)} {phrases[doc_id % 6]} {generate_text(-doc_id, 20)}"

    rows = [(doc_id, make_text(doc_id)) for doc_id in range(480)]
    return rows, make_labels_df(
        spark, "toxic", [(doc_id, int(doc_id % 6 < 2)) for doc_id in range(360)]
    )


@pytest.fixture(scope="module")
def toxicity(spark, insults):
    return train_toxicity(
        make_documents_df(spark, insults[0] + edge_case_documents()), insults[1]
    )


def test_toxicity_model_learns_unigrams_and_skip_grams_with_sparse_weights(
    spark, insults, toxicity
):
    scores = (
        with_toxicity(make_documents_df(spark, insults[0][360:]), toxicity)
        .select("doc_id", "score")
        .collect()
    )
    assert all((score >= 0.5) == (doc_id % 6 < 2) for doc_id, score in scores)
    texts = pa.array([text for _, text in insults[0][:360]])
    distinct_ngrams = np.unique(
        np.concatenate([hashes for _, hashes in hash_ngrams(texts)])
    )
    model_without_l1 = train_toxicity(
        make_documents_df(spark, insults[0]),
        insults[1],
        ToxicityTrainingConfig(learner=Ftrl(l1=0)),
    )
    assert len(toxicity.grams) < min(
        len(distinct_ngrams) / 1000, len(model_without_l1.grams)
    )


def test_toxicity_model_is_independent_of_row_order(spark, insults, toxicity):
    retrained_model = train_toxicity(
        make_documents_df(spark, insults[0][::-1] * 2).repartition(5), insults[1]
    )
    np.testing.assert_equal(vars(retrained_model), vars(toxicity))


def test_drops_only_toxic_rows_regardless_of_term_position(spark, toxicity):
    toxic_rows = [(1, f"{generate_text('long', 60_000)} SNARFLE!"), (None, "snarfle")]
    filtered_df = drop_toxic(
        make_documents_df(spark, edge_case_documents() + toxic_rows), toxicity
    )
    assert to_sorted_tuples(filtered_df) == to_sorted_tuples(
        make_documents_df(spark, edge_case_documents())
    )
    assert drop_toxic(make_documents_df(spark, []), toxicity).isEmpty()


def test_toxicity_scores_are_zero_without_toxic_examples(spark, insults):
    model = train_toxicity(make_documents_df(spark, []), insults[1])
    assert {
        row.score
        for row in with_toxicity(
            make_documents_df(spark, [(1, "snarfle"), (2, None)]), model
        ).collect()
    } == {0}


def test_toxicity_job_meets_holdout_accuracy_thresholds(spark, samples):
    data_dir = f"{samples}/sf0.1"
    accuracy = holdout_accuracy_by_label(
        spark, data_dir, queries.toxicity_scores(spark, data_dir), "predicted", "toxic"
    )
    assert accuracy[0] > 0.99 and accuracy[1] > 0.85


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    sample_a, sample_b = (
        bounded_sample(
            spark.range(0, 9000, 1, partitions), F.col("id"), 9000, 50
        ).collect()
        for partitions in (1, 7)
    )
    assert sample_a == sample_b and len(sample_a) == 50


def test_uncertain_documents_use_site_prior_and_sparse_sites_shrink_to_corpus_prior(
    spark,
):
    site_rates = {"good": 0.95, "poor": 0.05, "fair": 0.7, "weak": 0.3}
    sections = [
        *((host, "", rate) for host, rate in site_rates.items()),
        ("mixed", "news", 0.9),
        ("mixed", "spam", 0.1),
    ]
    confident_rows = [
        (None, host, path, 9.0 if n < 100 * rate else -9.0)
        for host, path, rate in sections
        for n in range(100)
    ]
    host_paths = [("good", ""), ("poor", ""), ("mixed", "news"), ("mixed", "spam")]
    host_paths += [("good", "new"), ("tiny", ""), (None, None)]
    uncertain_rows = [
        (doc_id, *host_path, 0.0) for doc_id, host_path in enumerate(host_paths)
    ]
    rows = [
        *confident_rows,
        *uncertain_rows,
        (None, "tiny", "", 9.0),
        (7, "poor", "", 9.0),
    ]
    pooled_df = pool_by_site(
        table(spark, "doc_id long, host string, path string, log_odds double", *rows),
        0.0,
    )
    good, poor, news, spam, new, tiny, unknown, confident = (
        row.score for row in sorted(pooled_df.dropna().collect())
    )
    assert (
        good > 0.9 and news > 0.85 and poor < 0.1 and spam < 0.15 and confident > 0.99
    )
    assert unknown == pytest.approx(0.5, abs=0.01) and unknown < tiny < new


@pytest.fixture(scope="module")
def graded(spark):
    def make_text(doc_id: int) -> str:
        words = generate_text(doc_id, 30 + doc_id % 50).split()
        junk_texts = [
            " | ".join(words),
            " ".join(word for word in words[:8] for _ in range(6)),
            "!! ".join(words).upper(),
        ]
        return junk_texts[doc_id % 7] if doc_id % 7 < 3 else " ".join(words)

    return [(doc_id, make_text(doc_id)) for doc_id in range(280)]


def test_quality_classifier_rejects_junk_and_scores_edge_cases(spark, graded):
    docs = make_documents_df(spark, graded + edge_case_documents())
    labels = make_labels_df(
        spark, "quality", [(doc_id, int(doc_id % 7 > 2)) for doc_id in range(200)]
    )
    classifier = train_quality(docs, labels)
    host = F.when(F.col("doc_id") % 3 > 0, F.col("doc_id") % 3)
    scored_df = score_quality(docs, classifier, host, F.lit(None).cast("string"))
    rows = scored_df.collect()
    assert len(rows) == len(graded + edge_case_documents()) and all(
        0 <= row.score <= 1 for row in rows
    )
    predictions = collect_by_key(
        scored_df.where(F.col("doc_id").between(200, 9003)), "doc_id"
    )
    assert all(
        row.keep == (doc_id < 9000 and doc_id % 7 > 2)
        for doc_id, row in predictions.items()
    )


def test_quality_classifier_handles_empty_documents_and_labels(spark):
    empty_df = make_documents_df(spark, [])
    site = F.lit("site")
    classifier = train_quality(empty_df, make_labels_df(spark, "quality", []))
    assert score_quality(empty_df, classifier, site, site).isEmpty()
    scored_row = score_quality(
        make_documents_df(spark, [(1, "some text")]), classifier, site, site
    ).first()
    assert scored_row.score == pytest.approx(0.5)


def test_parses_site_from_url(spark):
    urls = [
        "https://WWW.Example.com/en/1?x=/y/",
        "http://m.example.org/2",
        "no url",
        None,
    ]
    urls = table(spark, "url string", *zip(urls))
    expected = [("example.com", "en"), ("example.org", ""), (None, None), (None, None)]
    assert urls.select(*parse_site(F.col("url"))).collect() == expected


def test_quality_job_meets_holdout_accuracy_thresholds(spark, samples):
    data_dir = f"{samples}/sf0.1"
    accuracy = holdout_accuracy_by_label(
        spark, data_dir, queries.quality_scores(spark, data_dir), "keep", "quality"
    )
    assert accuracy[0] > 0.95 and accuracy[1] > 0.98
