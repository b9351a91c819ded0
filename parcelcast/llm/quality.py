"""Score document quality with hierarchical empirical Bayes, combining a text classifier with a site-level prior.

A logistic regression on text statistics gives each document a probability, and these are summed by path and by host.
Host rates are shrunk towards the corpus rate and path rates towards their host's, with prior strengths estimated from
the between-group variance. A document's prior is the leave-one-out rate of its path.
"""

from dataclasses import dataclass
from math import log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelcast.llm.arrays import run_start_mask, flatten_bytes, sizes_to_segment_ids
from parcelcast.llm.documents import clean_labels, salted_left_join, sanitize_text
from parcelcast.llm.sampling import bounded_sample
from parcelcast.llm.tasks import apply_text_udf
from parcelcast.llm.word_counts import split_words
from parcelcast.scratch import materialize

QUALITY_THRESHOLD = 0.5
MAX_EXAMPLES = 100_000

# Byte classes whose frequencies are used as text features.
_BYTE_CLASSES = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b".,;:",
    b"!?",
    b"|",
    b"#$%&*+<=>@\\^_`{}~",
    b"\n",
)
_BYTE_CLASS_MATRIX = np.array(
    [[byte in members for members in _BYTE_CLASSES] for byte in range(256)], np.float64
)
_MAX_LOG_ODDS = 30.0
_L2_PENALTY = 1e-4
# Prior strength, measured in documents, ranges from 1 to this cap, which applies when groups do not differ at all.
_MAX_PRIOR_STRENGTH = 1e6


def text_statistics(texts: pa.Array) -> np.ndarray:
    """Return a feature row for each full text: length, repetition, and capitals, digits and symbols per word."""
    data, byte_offsets = flatten_bytes(texts)
    histogram = np.bincount(
        sizes_to_segment_ids(np.diff(byte_offsets)) << 8 | data,
        minlength=len(texts) << 8,
    ).reshape(-1, 256)
    words, word_offsets = split_words(texts)
    word_counts = np.diff(word_offsets)
    doc_word_keys = (
        sizes_to_segment_ids(word_counts) << 32
        | pc.dictionary_encode(words).indices.to_numpy()
    )
    is_repeat = ~run_start_mask(doc_word_keys)
    triple_repeat_counts = np.bincount(
        doc_word_keys[1:][is_repeat[1:] & is_repeat[:-1]] >> 32, minlength=len(texts)
    )
    doc_word_keys.sort()
    distinct_counts = np.bincount(
        doc_word_keys[run_start_mask(doc_word_keys)] >> 32, minlength=len(texts)
    )

    ratios = np.column_stack(
        [
            histogram @ _BYTE_CLASS_MATRIX,
            triple_repeat_counts,
            word_counts - distinct_counts,
        ]
    ) / (word_counts[:, None] + 1)
    length_features = [
        np.log1p(word_counts),
        1 / np.sqrt(word_counts + 1),
        np.log1p(np.diff(byte_offsets) / (word_counts + 1)),
    ]
    return np.column_stack(
        [*length_features, np.log1p(ratios), np.sqrt(np.minimum(ratios, 1))]
    )


@dataclass(frozen=True)
class QualityClassifier:
    """Logistic model of good quality over `text_statistics` features, with the base log-odds of its training set."""

    weights: np.ndarray | float
    bias: float
    base_log_odds: float

    def log_odds(self, spark: SparkSession, text: Column) -> Column:
        def predict_log_odds(texts: pa.Array) -> pa.Array:
            features = text_statistics(texts)
            log_odds = np.clip(
                (features * self.weights).sum(axis=1) + self.bias,
                -_MAX_LOG_ODDS,
                _MAX_LOG_ODDS,
            )
            return pa.array(np.where(features[:, 0] > 0, log_odds, -_MAX_LOG_ODDS))

        return apply_text_udf(spark, predict_log_odds, text, "double")


def train_quality(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> QualityClassifier:
    """Train a classifier for `labels.quality` on at most `max_examples` labeled ids.

    Null labels are ignored. If either class is missing, the model predicts the smoothed positive rate for every text
    that contains words.
    """
    valid_labels_df = clean_labels(labels, "quality")
    sampled_labels_df = bounded_sample(
        valid_labels_df, F.col("doc_id"), valid_labels_df.count(), max_examples
    )

    def extract_features(texts: pa.Array) -> pa.Array:
        return pa.array(list(text_statistics(texts)))

    labeled_df = docs.select("doc_id", "text").join(
        F.broadcast(sampled_labels_df), "doc_id"
    )
    features = apply_text_udf(
        docs.sparkSession, extract_features, sanitize_text(), "array<double>"
    )
    train_df = materialize(
        labeled_df.select("doc_id", "label", features.alias("statistics")).distinct()
    )
    num_positive, num_negative = train_df.agg(
        F.count_if(F.col("label") == 1), F.count_if(F.col("label") == 0)
    ).first()
    base_log_odds = log((num_positive + 1) / (num_negative + 1))
    if not (num_positive and num_negative):
        return QualityClassifier(0.0, base_log_odds, base_log_odds)
    estimator = LogisticRegression(regParam=_L2_PENALTY, maxIter=50, tol=1e-5)
    model = estimator.fit(
        train_df.select("label", array_to_vector("statistics").alias("features"))
    )
    return QualityClassifier(
        model.coefficients.toArray(), model.intercept, base_log_odds
    )


def parse_site(url: Column) -> tuple[Column, Column]:
    """Return a URL's host, without "www." or "m.", and its top-level directory. Both are null if parsing fails."""
    host = F.regexp_replace(
        F.lower(F.try_parse_url(url, F.lit("HOST"))), r"^(www|m)\.", ""
    )
    return host, F.regexp_extract(F.try_parse_url(url, F.lit("PATH")), "^/([^/]*)/", 1)


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def _estimate_prior_strength(group_stats_df: DataFrame) -> float:
    """Estimate the prior strength of the parent's rate, in documents, using the beta-binomial method of moments.

    `group_stats_df` must have `n`, `good`, `parent_n` and `parent_good`. Overdispersion relative to the binomial is
    attributed to true differences between groups.
    """
    parent_rate = F.try_divide("parent_good", "parent_n")
    dof_correction = 1 - F.try_divide("n", "parent_n")
    binomial_variance = parent_rate * (1 - parent_rate) * dof_correction
    excess_variance = (F.col("good") - F.col("n") * parent_rate) ** 2 / F.col(
        "n"
    ) - binomial_variance
    correlation = (
        group_stats_df.agg(
            F.try_divide(
                F.sum(excess_variance), F.sum((F.col("n") - 1) * binomial_variance)
            )
        ).first()[0]
        or 0.0
    )
    return max(1 / max(correlation, 1 / _MAX_PRIOR_STRENGTH) - 1, 1.0)


def pool_by_site(predictions_df: DataFrame, base_log_odds: float) -> DataFrame:
    """Apply site priors to rows of `doc_id`, `host`, `path` and `log_odds`, returning the `score_quality` columns."""
    predictions_df = materialize(
        predictions_df.select(
            "doc_id",
            F.struct("host").alias("site"),
            F.struct("host", "path").alias("section"),
            "log_odds",
            _sigmoid(F.col("log_odds")).alias("text_score"),
        )
    )
    agg_exprs = (F.count("*").alias("n"), F.sum("text_score").alias("good"))
    path_stats_df = materialize(
        predictions_df.groupBy("site", "section").agg(*agg_exprs)
    )
    host_stats_df = path_stats_df.groupBy("site").agg(
        F.sum("n").alias("n"), F.sum("good").alias("good")
    )
    num_docs, score_sum = (
        total or 0 for total in host_stats_df.agg(F.sum("n"), F.sum("good")).first()
    )
    path_stats_df = materialize(
        salted_left_join(
            path_stats_df,
            host_stats_df.toDF("site", "parent_n", "parent_good"),
            ["site"],
            F.col("section"),
        )
    )
    host_strength = _estimate_prior_strength(
        host_stats_df.withColumns(
            {"parent_n": F.lit(num_docs), "parent_good": F.lit(score_sum)}
        )
    )
    path_strength = _estimate_prior_strength(path_stats_df)

    def shrink_leave_one_out_rate(
        sum_col: str, count_col: str, prior: Column | float, strength: float
    ) -> Column:
        return (F.col(sum_col) - F.col("text_score") + strength * prior) / (
            F.col(count_col) - 1 + strength
        )

    prior = F.least(F.greatest("path_rate", F.lit(1e-9)), F.lit(1 - 1e-9))
    return (
        salted_left_join(
            predictions_df,
            path_stats_df.drop("site"),
            ["section"],
            F.struct("doc_id", "log_odds"),
        )
        .withColumn(
            "host_rate",
            shrink_leave_one_out_rate(
                "parent_good",
                "parent_n",
                (score_sum + 1) / (num_docs + 2),
                host_strength,
            ),
        )
        .withColumn(
            "path_rate",
            shrink_leave_one_out_rate("good", "n", F.col("host_rate"), path_strength),
        )
        .withColumn(
            "score",
            _sigmoid(F.col("log_odds") - base_log_odds + F.log(prior / (1 - prior))),
        )
        .select(
            "doc_id",
            "score",
            (F.col("score") >= QUALITY_THRESHOLD).alias("keep"),
            "text_score",
            "host_rate",
            "path_rate",
        )
    )


def score_quality(
    docs: DataFrame, classifier: QualityClassifier, host: Column, path: Column
) -> DataFrame:
    """Return `doc_id`, the posterior `score`, `keep`, `text_score`, `host_rate` and `path_rate` for each input row.

    Null or blank text gets the minimum classifier score. A null host or path forms its own group, duplicate rows all
    count, and other columns are ignored. Use `parse_site` to derive `host` and `path` from a URL.
    """
    log_odds = classifier.log_odds(docs.sparkSession, sanitize_text())
    predictions_df = docs.select(
        "doc_id", host.alias("host"), path.alias("path"), log_odds.alias("log_odds")
    )
    return pool_by_site(predictions_df, classifier.base_log_odds)
