"""Toxicity scoring with sparse logistic regression over hashed word n-grams and skip-grams.

N-grams from a bounded sample of labelled documents are counted per class across the cluster. Those strongly associated
with one class are selected as features, and their weights are fitted with FTRL-proximal. L1 regularisation drives most
weights to zero, and only the non-zero weights are broadcast to score the corpus.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import inf, log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelcast.llm.arrays import (
    sizes_to_offsets,
    run_start_mask,
    find_in_sorted,
    pack_binary,
    run_offsets,
    unpack_binary,
)
from parcelcast.llm.documents import clean_labels, sanitize_text
from parcelcast.llm.ftrl import Ftrl, sigmoid
from parcelcast.llm.grams import HASH_BITS, hash_ngrams
from parcelcast.llm.sampling import bounded_sample
from parcelcast.llm.tasks import apply_text_udf, ship_library, iter_text_batches
from parcelcast.scratch import materialize, release

TOXICITY_THRESHOLD = 0.5

_PREFILTER_BITS = 20


@dataclass(frozen=True)
class ToxicityTrainingConfig:
    # Maximum number of training documents per class. The bias is corrected for this downsampling.
    examples_per_class: int = 16_000
    # Minimum document frequency and G statistic for an n-gram to be selected. 10.83 corresponds to p = 0.001.
    min_documents: int = 3
    min_evidence: float = 10.83
    # Maximum number of n-grams to keep, ranked by G statistic. This also caps the broadcast model at 2 MB.
    max_grams: int = 1 << 17
    learner: Ftrl = Ftrl()


def _match_known_ngrams(
    texts: pa.Array, known_ngrams: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text and n-gram indices of each distinct match, ordered by text. `known_ngrams` must be sorted."""
    prefilter = np.zeros(1 << _PREFILTER_BITS, bool)
    prefilter[known_ngrams >> HASH_BITS - _PREFILTER_BITS] = True
    pairs = []
    for text_indices, ngrams in hash_ngrams(texts):
        candidates = np.flatnonzero(prefilter[ngrams >> HASH_BITS - _PREFILTER_BITS])
        found, ngram_indices = find_in_sorted(known_ngrams, ngrams[candidates])
        pairs.append(text_indices[candidates[found]] << 32 | ngram_indices)
    return np.divmod(np.unique(np.concatenate(pairs)), 1 << 32)


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse logistic regression model: n-gram hashes in ascending order, their non-zero weights and the bias."""

    grams: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, spark: SparkSession, text: Column) -> Column:
        """Return the probability that the whole text is toxic. A text with no known n-grams scores `sigmoid(bias)`."""
        broadcast_model = spark.sparkContext.broadcast(self)

        def predict_toxicity(texts: pa.Array) -> pa.Array:
            model = broadcast_model.value
            text_indices, ngram_indices = _match_known_ngrams(texts, model.grams)
            return pa.array(
                sigmoid(
                    model.bias
                    + np.bincount(
                        text_indices, model.weights[ngram_indices], len(texts)
                    )
                )
            )

        return apply_text_udf(spark, predict_toxicity, text, "double")


def _count_ngrams_by_bucket(
    examples: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield per-class document frequencies for each n-gram, bucketed by the upper bits of its hash."""
    for batch in examples:
        for label in (0, 1):
            for texts in iter_text_batches(
                batch["text"].filter(batch["label"].to_numpy() == label)
            ):
                pairs = np.sort(
                    np.concatenate(
                        [
                            ngrams * len(texts) + text_idx
                            for text_idx, ngrams in hash_ngrams(texts)
                        ]
                    )
                )
                ngrams = pairs[run_start_mask(pairs)] // len(texts)
                ngram_offsets = run_offsets(run_start_mask(ngrams))
                ngrams = ngrams[ngram_offsets[:-1]]
                bucket_offsets = run_offsets(run_start_mask(ngrams >> 32))
                yield pa.record_batch(
                    {
                        "bucket": ngrams[bucket_offsets[:-1]] >> 32,
                        "label": np.full(len(bucket_offsets) - 1, label),
                        "tags": pack_binary(ngrams.astype(np.uint32), bucket_offsets),
                        "documents": pack_binary(
                            np.diff(ngram_offsets).astype(np.uint32), bucket_offsets
                        ),
                    }
                )


def _select_ngrams(
    examples: DataFrame, toxic_fraction: float, config: ToxicityTrainingConfig
) -> np.ndarray:
    def compute_g_statistics(bucket: pa.Table) -> pa.Table:
        tags, sizes = unpack_binary(bucket["tags"], np.uint32)
        tags, ngram_indices = np.unique(tags, return_inverse=True)
        cells = 2 * ngram_indices + np.repeat(bucket["label"].to_numpy(), sizes)
        observed = np.bincount(
            cells, unpack_binary(bucket["documents"], np.uint32)[0], 2 * len(tags)
        ).reshape(-1, 2)
        is_frequent = observed.sum(axis=1) >= config.min_documents
        tags = tags[is_frequent].astype(np.int64)
        observed = observed[is_frequent]
        expected = np.outer(observed.sum(axis=1), [1 - toxic_fraction, toxic_fraction])
        g_statistics = 2 * (observed * np.log(np.maximum(observed, 1) / expected)).sum(
            axis=1
        )
        return pa.table(
            {"gram": bucket["bucket"][0].as_py() << 32 | tags, "evidence": g_statistics}
        )

    top_ngrams = (
        examples.mapInArrow(
            _count_ngrams_by_bucket,
            "bucket long, label long, tags binary, documents binary",
        )
        .groupBy("bucket")
        .applyInArrow(compute_g_statistics, "gram long, evidence double")
        .filter(F.col("evidence") >= config.min_evidence)
        .orderBy(F.desc("evidence"), "gram")
        .limit(config.max_grams)
    )
    return np.sort(top_ngrams.toArrow()["gram"].to_numpy())


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, max_per_class: int
) -> tuple[DataFrame, float]:
    """Return a deduplicated sample of labelled texts and the log-odds bias correction for the downsampling."""
    labelled = materialize(
        clean_labels(labels, "toxic").join(docs.select("doc_id").distinct(), "doc_id")
    )
    counts = {0: 0, 1: 0} | dict(labelled.groupBy("label").count().collect())
    clean, toxic = (
        bounded_sample(
            labelled.filter(F.col("label") == c),
            F.col("doc_id"),
            counts[c],
            max_per_class,
        )
        for c in (0, 1)
    )
    texts = docs.select("doc_id", sanitize_text().alias("text")).join(
        F.broadcast(clean.union(toxic)), "doc_id"
    )
    deduplicated = texts.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
    examples = materialize(
        deduplicated.groupBy("text").agg(F.max("label").alias("label"))
    )
    return examples, log(max(counts[1], max_per_class) / max(counts[0], max_per_class))


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    config: ToxicityTrainingConfig = ToxicityTrainingConfig(),
) -> ToxicityModel:
    """Train a model to predict `labels.toxic` from the texts in `docs`, independent of partitioning and row order.

    Null labels and labels with no matching document are ignored. Duplicate texts count once and are toxic if any copy
    is. A duplicate id keeps its lexicographically greatest text. With no toxic examples every score is 0; with only
    toxic examples every score is 1.
    """
    spark = docs.sparkSession
    ship_library(spark)
    examples, bias_correction = _sample_training_examples(
        docs, labels, config.examples_per_class
    )
    bytes_by_label = dict(
        examples.groupBy("label").agg(F.sum(F.octet_length("text") + 1)).collect()
    )
    if len(bytes_by_label) < 2:
        return ToxicityModel(
            np.empty(0, np.int64), np.empty(0), inf if 1 in bytes_by_label else -inf
        )
    ngrams = _select_ngrams(
        examples, bytes_by_label[1] / sum(bytes_by_label.values()), config
    )

    def encode_features(texts: pa.Array) -> pa.Array:
        text_indices, ngram_indices = _match_known_ngrams(texts, ngrams)
        return pack_binary(
            ngram_indices.astype(np.int32),
            sizes_to_offsets(np.bincount(text_indices, minlength=len(texts))),
        )

    encoded = apply_text_udf(spark, encode_features, F.col("text"), "binary").alias(
        "coordinates"
    )
    train_table = (
        examples.select(F.xxhash64("text").alias("turn"), "label", encoded)
        .toArrow()
        .sort_by("turn")
    )
    release(examples)
    features, sizes = unpack_binary(train_table["coordinates"], np.int32)
    weights, bias = config.learner.fit(
        features, sizes, train_table["label"].to_numpy(), len(ngrams)
    )
    return ToxicityModel(
        ngrams[weights != 0], weights[weights != 0], bias + bias_correction
    )


def with_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace the `score` column with each text's toxicity score. Null text is scored as an empty string."""
    return docs.withColumn("score", model.score(docs.sparkSession, sanitize_text()))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Keep the rows that score below `threshold`, preserving the schema."""
    return docs.filter(model.score(docs.sparkSession, sanitize_text()) < threshold)
