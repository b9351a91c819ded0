"""Check forward-backward and Viterbi against path enumeration, and language model scores against reference formulas."""

import math
import zlib
from collections import Counter
from itertools import product

import numpy as np
import pytest

from parcelcast.llm import queries
from parcelcast.llm.chains import PackedSequences
from parcelcast.llm.hidden_markov import (
    BaumWelchConfig,
    score_texts,
    train_language_model,
)
from parcelcast.llm.word_counts import END, RARE
from tests.llm.corpus import make_documents_df, edge_case_documents, generate_text
from tests.support import to_pandas_df


def reference_tokenize(text: str | None) -> list[bytes]:
    return [*(text or "").encode().lower().split(), b""]


def unigram_scores(text: str | None, counts: Counter) -> tuple:
    tokens = reference_tokenize(text)
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    base_score = math.fsum(
        math.log10((counts[token] + 0.5) / smoothed_total) for token in tokens
    )
    return len(tokens), sum(token in counts for token in tokens), base_score


def test_forward_backward_and_viterbi_match_brute_force():
    rng = np.random.default_rng(0)
    lengths = np.array([3, 0, 5, 1, 5, 2])
    start = rng.random(3)
    transitions = rng.random((3, 3))
    emissions = rng.random((3, lengths.sum()))
    likelihoods = np.ones(len(lengths))
    posteriors = np.zeros(emissions.shape)
    transition_counts = np.zeros((3, 3))
    best_states = []
    for sequence in np.flatnonzero(lengths):
        positions = lengths[:sequence].sum() + np.arange(lengths[sequence])
        paths = np.array(list(product(range(3), repeat=len(positions))))
        weights = (
            start[paths[:, 0]]
            * transitions[paths[:, :-1], paths[:, 1:]].prod(1)
            * emissions[paths, positions].prod(1)
        )
        likelihoods[sequence] = weights.sum()
        np.add.at(posteriors, (paths, positions), weights[:, None] / weights.sum())
        np.add.at(
            transition_counts,
            (paths[:, :-1], paths[:, 1:]),
            weights[:, None] / weights.sum(),
        )
        best_states += paths[weights.argmax()].tolist()

    packed = PackedSequences(lengths)
    actual_posteriors, actual_counts, scales = packed.expectations(
        start, transitions, emissions[:, packed.order]
    )
    assert actual_posteriors == pytest.approx(
        posteriors[:, packed.order]
    ) and actual_counts == pytest.approx(transition_counts)
    assert np.exp(np.bincount(packed.sequence, np.log(scales))) == pytest.approx(
        likelihoods
    )
    decoded = packed.viterbi(
        *map(np.log, (start, transitions, emissions[:, packed.order]))
    )
    assert list(decoded) == list(np.array(best_states)[packed.order])


@pytest.fixture(scope="module")
def training_rows():
    languages = (["ba", "ke", "di"], ["lo", "mu", "sa"])
    bilingual_rows = [
        (doc_id, generate_text(doc_id, 60, languages[doc_id % 2]))
        for doc_id in range(60)
    ]
    return [*bilingual_rows, *edge_case_documents()[:4], (7, "x x y")]


@pytest.fixture(scope="module")
def model(spark, training_rows):
    return train_language_model(
        make_documents_df(spark, training_rows), BaumWelchConfig(states=2)
    )


def test_edge_case_scores_match_reference_formulas(spark, training_rows, model):
    counts = Counter(
        token for _, text in training_rows for token in reference_tokenize(text)
    )
    symbol_ids = {b"": END} | {
        word.encode(): i
        for i, word in enumerate(model.alphabet.words.to_pylist(), start=2)
    }
    rare_mass = 0.5 + sum(
        count + 0.5 for token, count in counts.items() if token not in symbol_ids
    )

    def forward_log_likelihood(text: str | None) -> float:
        state_probs = model.parameters.start
        log_likelihood = 0.0
        for token in reference_tokenize(text):
            prob_given_symbol = (
                1 if token in symbol_ids else (counts[token] + 0.5) / rare_mass
            )
            joint = (
                state_probs
                * model.parameters.emissions[:, symbol_ids.get(token, RARE)]
                * prob_given_symbol
            )
            state_probs = joint / joint.sum() @ model.parameters.moves
            log_likelihood = log_likelihood + math.log10(joint.sum())
        return log_likelihood

    rows = [*edge_case_documents(), (1, "X y z ba")]
    actual = sorted(
        score_texts(make_documents_df(spark, rows), model).collect(),
        key=lambda row: repr(row[:3]),
    )
    expected = [
        (doc_id, *unigram_scores(text, counts), forward_log_likelihood(text))
        for doc_id, text in rows
    ]
    expected.sort(key=lambda row: repr(row[:3]))
    assert [(row[:3], row[3:]) for row in actual] == [
        (row[:3], pytest.approx(row[3:], rel=1e-9)) for row in expected
    ]
    assert all(
        probs.sum(axis=-1) == pytest.approx(1)
        for probs in vars(model.parameters).values()
    )


def test_hidden_states_separate_two_languages(spark, model):
    scored = score_texts(
        make_documents_df(
            spark, [(1, generate_text("unseen", 300, ["lo", "mu", "sa"]))]
        ),
        model,
    ).first()
    assert (scored.score - scored.base_score) / scored.n_tokens == pytest.approx(
        math.log10(2), abs=0.02
    )


def test_partitioning_does_not_change_the_model(spark, training_rows, model):
    retrained = train_language_model(
        make_documents_df(spark, training_rows[::-1]).repartition(5),
        BaumWelchConfig(states=2),
    )
    assert retrained.parameters.emissions == pytest.approx(
        model.parameters.emissions, rel=1e-3
    )


def test_scoring_and_training_handle_empty_input(spark, model):
    assert score_texts(make_documents_df(spark, []), model).isEmpty()
    empty_model = train_language_model(
        make_documents_df(spark, []), BaumWelchConfig(iterations=1)
    )
    scored = score_texts(
        make_documents_df(spark, [(1, "two words")]), empty_model
    ).first()
    assert scored[:4] == (1, 3, 0, 0) and -math.inf < scored.score < 0


def test_job_beats_unigram_baseline_on_held_out_documents(spark, sample_dir):
    texts = dict(
        queries.read_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 5 == 1
    }
    counts = Counter(
        token
        for doc_id in texts.keys() - held_out_ids
        for token in reference_tokenize(texts[doc_id])
    )
    scores = to_pandas_df(queries.language_model_scores(spark, sample_dir))
    assert set(scores.doc_id[scores.held_out]) == held_out_ids and set(
        scores.train_tokens
    ) == {counts.total()}
    expected = np.array(
        [unigram_scores(texts[doc_id], counts) for doc_id in scores.doc_id]
    )
    assert scores[["n_tokens", "n_known", "base_score"]].to_numpy() == pytest.approx(
        expected, rel=1e-10
    )
    assert (
        scores.score[scores.held_out].sum() > scores.base_score[scores.held_out].sum()
    )
