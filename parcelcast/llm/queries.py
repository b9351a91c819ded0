"""Predefined corpus jobs. Each takes a Spark session and a directory of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelcast.llm.decontamination import contamination_report
from parcelcast.llm.documents import in_fold
from parcelcast.llm.extraction import train_crf_on_markup, with_main_text
from parcelcast.llm.hidden_markov import score_texts, train_language_model
from parcelcast.llm.nearest import quantize_embeddings, top_inner_products
from parcelcast.llm.packing import packing_layout
from parcelcast.llm.quality import score_quality, train_quality
from parcelcast.llm.repeats import deduplicate_substrings
from parcelcast.llm.simhash import near_duplicate_groups
from parcelcast.llm.token_counts import with_token_counts
from parcelcast.llm.toxicity import (
    TOXICITY_THRESHOLD,
    ToxicityModel,
    train_toxicity,
    with_toxicity,
)

CLASSIFIER_HOLDOUT_FOLD = 0
LANGUAGE_MODEL_HOLDOUT_FOLD = 1
QUERY_SAMPLE_INTERVAL = 100
TOKEN_LIMIT = 512


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def _read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").filter(
        ~in_fold(CLASSIFIER_HOLDOUT_FOLD)
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the documents and labels in `data_dir`, excluding the 20% holdout fold."""
    return train_toxicity(
        read_table(spark, data_dir, "documents"), _read_training_labels(spark, data_dir)
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document duplicates 50-byte substrings of earlier documents, with a hash of the rest."""
    return deduplicate_substrings(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def exact_top_k_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 neighbors by quantized inner product for each embedding whose id is divisible by 100."""
    vectors = quantize_embeddings(read_table(spark, data_dir, "embeddings"))
    return top_inner_products(
        vectors.filter(F.col("vec_id") % QUERY_SAMPLE_INTERVAL == 0), vectors
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and whether its label was held out from training."""
    scored_df = with_toxicity(
        read_table(spark, data_dir, "documents"), toxicity_model(spark, data_dir)
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    return scored_df.select(
        "doc_id",
        in_fold(CLASSIFIER_HOLDOUT_FOLD).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under unigram and hidden Markov models trained on 80% of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = in_fold(LANGUAGE_MODEL_HOLDOUT_FOLD)
    model = train_language_model(docs.filter(~is_held_out))
    train_tokens = F.lit(model.alphabet.tokens).cast("long").alias("train_tokens")
    return score_texts(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each piece of each tokenized document to a position in a 2,048-token training sequence."""
    return packing_layout(read_table(spark, data_dir, "documents"))


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text using a CRF trained on pages whose markup identifies the main content."""
    pages = read_table(spark, data_dir, "pages")
    extracted_df = with_main_text(pages, train_crf_on_markup(pages))
    return extracted_df.select(
        "page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars")
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bytes and BPE tokens in each document and flag documents with more than 512 tokens."""
    counts_df = with_token_counts(read_table(spark, data_dir, "documents"))
    return counts_df.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark item, verbatim or with different numbers, names and units."""
    return contamination_report(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of good quality, using `source` as the host and `lang` as the path."""
    docs = read_table(spark, data_dir, "documents")
    return score_quality(
        docs,
        train_quality(docs, _read_training_labels(spark, data_dir)),
        F.col("source"),
        F.col("lang"),
    )


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )
