"""Hidden Markov language model, trained with Baum-Welch on the full corpus and scored with the scaled forward algorithm.

States emit symbols from an `Alphabet`. The probability of its `RARE` symbol is split among the rare words according to
their corpus counts, which stay in a distributed table. Every word therefore has its own probability, over the same
event space as the unigram model, while the broadcast part of the model stays bounded in size.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelcast.llm.arrays import (
    iter_batch_slices,
    sizes_to_offsets,
    pack_binary,
    concat_ranges,
    unpack_binary,
)
from parcelcast.llm.chains import PackedSequences
from parcelcast.llm.documents import sanitize_text
from parcelcast.llm.tasks import apply_text_udf
from parcelcast.llm.word_counts import (
    PSEUDO_COUNT,
    RARE,
    SPLIT_BATCH_BYTES,
    Alphabet,
    count_tokens,
)
from parcelcast.scratch import materialize, release

_LATTICE_BYTES = 16 << 20
_PARTIAL_SCORES_SCHEMA = (
    "struct<n_tokens: long, base_score: double, score: double, rare: array<string>>"
)


@dataclass(frozen=True)
class BaumWelchConfig:
    states: int = 8
    iterations: int = 6
    # Minimum count and minimum fraction of all tokens for a word to get its own emission probabilities.
    min_count: int = 3
    min_share: float = 1e-6
    # Strength of the unigram prior on each state's emissions, in pseudo-counts per symbol.
    smoothing: float = 0.5
    # Initial self-transition weight. A high value helps states specialize by topic and language in few iterations.
    persistence: float = 0.95
    seed: int = 0


@dataclass(frozen=True)
class Parameters:
    """HMM initial-state, transition (row state to column state) and per-state emission probabilities."""

    start: np.ndarray
    moves: np.ndarray
    emissions: np.ndarray

    @classmethod
    def from_counts(cls, *counts: np.ndarray) -> "Parameters":
        return cls(
            *(
                np.ascontiguousarray(table / table.sum(axis=-1, keepdims=True))
                for table in counts
            )
        )

    def lattices(
        self, symbols: np.ndarray, lengths: np.ndarray
    ) -> Iterator[tuple[np.ndarray, PackedSequences, np.ndarray]]:
        """Yield text indices, packed sequences and packed symbols for bounded batches of whole, similar-length texts."""
        length_order = np.argsort(lengths, kind="stable")
        offsets = sizes_to_offsets(lengths)
        for batch_slice in iter_batch_slices(
            lengths[length_order], _LATTICE_BYTES // self.start.nbytes
        ):
            text_idx = length_order[batch_slice]
            packed = PackedSequences(lengths[text_idx])
            yield text_idx, packed, symbols[
                concat_ranges(offsets[text_idx], lengths[text_idx])
            ][packed.order].astype(np.intp)

    def log10_likelihoods(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        likelihoods = np.empty(len(lengths))
        for text_idx, packed, observations in self.lattices(symbols, lengths):
            _, scales = packed.forward(
                self.start, self.moves, self.emissions.take(observations, axis=1)
            )
            likelihoods[text_idx] = np.bincount(packed.sequence, np.log10(scales))
        return likelihoods


def expected_counts(
    encoded_df: DataFrame, parameters: Parameters, dtype: np.dtype
) -> list[np.ndarray]:
    """Run the E-step: sum expected start, transition and emission counts within and then across partitions."""
    num_states, num_symbols = parameters.emissions.shape
    float32_params = Parameters(
        *(table.astype(np.float32) for table in vars(parameters).values())
    )
    broadcast_params = encoded_df.sparkSession.sparkContext.broadcast(float32_params)
    state_cols = [f"state_{n}" for n in range(num_states)]

    def accumulate_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        model = broadcast_params.value
        totals = np.zeros((num_states, 1 + num_states + num_symbols))
        starts, transitions, emissions = np.hsplit(totals, [1, 1 + num_states])
        for batch in batches:
            for _, packed, observations in model.lattices(
                *unpack_binary(batch["symbols"], dtype)
            ):
                posteriors, batch_transitions, _ = packed.expectations(
                    model.start, model.moves, model.emissions.take(observations, axis=1)
                )
                starts += posteriors[:, packed.first].sum(axis=1, keepdims=True)
                transitions += batch_transitions
                emissions += [
                    np.bincount(observations, posterior, num_symbols)
                    for posterior in posteriors
                ]
        nonzero_events = np.flatnonzero(totals.any(axis=0))
        yield pa.record_batch(
            [nonzero_events, *totals.take(nonzero_events, axis=1).astype(np.float32)],
            ["event", *state_cols],
        )

    partial_counts_df = encoded_df.mapInArrow(
        accumulate_counts,
        ", ".join(["event long", *(f"{name} float" for name in state_cols)]),
    )
    event_counts = (
        partial_counts_df.groupBy("event")
        .agg(*(F.sum(name).alias(name) for name in state_cols))
        .toArrow()
    )
    broadcast_params.destroy()
    totals = np.zeros((num_states, 1 + num_states + num_symbols))
    totals[:, event_counts["event"].to_numpy()] = [
        event_counts[name].to_numpy() for name in state_cols
    ]
    return [totals[:, 0], *np.hsplit(totals[:, 1:], [num_states])]


@dataclass(frozen=True)
class LanguageModel:
    counts: DataFrame
    alphabet: Alphabet
    parameters: Parameters


def train_language_model(
    docs: DataFrame, config: BaumWelchConfig = BaumWelchConfig()
) -> LanguageModel:
    """Train the HMM on all texts, untruncated, in every iteration. Null text is empty; duplicate rows all count."""
    token_counts_df = count_tokens(docs)
    alphabet = Alphabet.of(token_counts_df, config.min_count, config.min_share)

    def encode(texts: pa.Array) -> pa.Array:
        return pack_binary(*alphabet.encode(texts)[:2])

    symbols = apply_text_udf(
        docs.sparkSession, encode, sanitize_text(), "binary", SPLIT_BATCH_BYTES
    )
    encoded_df = materialize(docs.select(symbols.alias("symbols")))

    num_states = config.states
    unigram_probs = alphabet.masses / alphabet.masses.sum()
    parameters = Parameters.from_counts(
        np.ones(num_states),
        config.persistence * np.eye(num_states) + (1 - config.persistence) / num_states,
        unigram_probs
        * np.random.default_rng(config.seed).uniform(
            0.25, 1.75, (num_states, len(unigram_probs))
        ),
    )
    prior = config.smoothing * len(unigram_probs) * unigram_probs
    for _ in range(config.iterations):
        starts, transitions, emissions = expected_counts(
            encoded_df, parameters, alphabet.dtype
        )
        parameters = Parameters.from_counts(
            starts + PSEUDO_COUNT, transitions + PSEUDO_COUNT, emissions + prior
        )
    release(encoded_df)
    return LanguageModel(token_counts_df, alphabet, parameters)


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `n_known` (tokens seen in training), `base_score` and `score` for each input row.

    Both scores are log10 probabilities of the full text: `base_score` under the smoothed unigram model and `score`
    under the HMM, marginalized over all state paths. Null or empty text is scored as just the end token. A model
    trained on no rows has no known tokens and gives a base score of 0. Null ids and duplicate rows are scored
    normally, and other columns are ignored.
    """
    spark = docs.sparkSession
    broadcast_model = spark.sparkContext.broadcast((model.alphabet, model.parameters))

    def score_symbols(texts: pa.Array) -> pa.Array:
        alphabet, parameters = broadcast_model.value
        symbols, offsets, rare_tokens = alphabet.encode(texts)
        base_scores = np.add.reduceat(
            np.log10(alphabet.masses / alphabet.total_mass)[symbols], offsets[:-1]
        )
        fields = [
            np.diff(offsets),
            base_scores,
            parameters.log10_likelihoods(symbols, np.diff(offsets)),
            rare_tokens,
        ]
        return pa.StructArray.from_arrays(
            fields, ["n_tokens", "base_score", "score", "rare"]
        )

    scores = apply_text_udf(
        spark, score_symbols, sanitize_text(), _PARTIAL_SCORES_SCHEMA, SPLIT_BATCH_BYTES
    )
    indexed_df = docs.select(
        "doc_id", F.monotonically_increasing_id().alias("row"), scores.alias("scores")
    )
    partial_scores_df = materialize(indexed_df.select("doc_id", "row", "scores.*"))

    # Frequent words were already scored with the broadcast alphabet, so no training word is a hot key in this join.
    rare_token_prob = (F.coalesce("count", F.lit(0)) + PSEUDO_COUNT) / float(
        model.alphabet.masses[RARE]
    )
    rare_scores_df = (
        partial_scores_df.select("row", F.explode("rare").alias("token"))
        .join(model.counts, "token", "left")
        .groupBy("row")
        .agg(
            F.sum(F.log10(rare_token_prob)).alias("spelling"),
            F.count_if(F.col("count").isNull()).alias("unseen"),
        )
    )
    num_known = (
        F.col("n_tokens") - F.col("unseen")
        if model.alphabet.tokens
        else F.lit(0).cast("long")
    )
    total_scores = (
        (F.col(name) + F.col("spelling")).alias(name)
        for name in ("base_score", "score")
    )
    joined_df = partial_scores_df.join(rare_scores_df, "row", "left").fillna(
        0, ["spelling", "unseen"]
    )
    return joined_df.select(
        "doc_id", "n_tokens", num_known.alias("n_known"), *total_scores
    )
