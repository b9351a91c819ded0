"""Five-stage pipeline that filters, deduplicates and packs raw documents into training sequences.

Each stage takes a session, the previous stage's output, and the directory of the labelled documents and the benchmark.
All but the last preserve the input schema. See each underlying operator for how it handles nulls and duplicate rows.
"""

from pyspark.sql import DataFrame, SparkSession

from parcelcast.llm.decontamination import drop_contaminated
from parcelcast.llm.packing import training_sequences
from parcelcast.llm.queries import read_table, toxicity_model
from parcelcast.llm.repeats import remove_duplicate_substrings
from parcelcast.llm.simhash import drop_near_duplicates
from parcelcast.llm.toxicity import drop_toxic
from parcelcast.scratch import materialize, release


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a predicted toxicity probability above 0.5."""
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def simhash_near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each cluster of near duplicates."""
    return drop_near_duplicates(docs)


def suffix_array_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove substrings that also occur in an earlier document, and drop documents left empty."""
    return remove_duplicate_substrings(docs)


def benchmark_decontamination(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def best_fit_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise and pack documents into one row per training sequence, with its token IDs and their provenance."""
    return training_sequences(docs)


STAGES = [
    ("toxicity", toxicity),
    ("simhash_near_dedup", simhash_near_dedup),
    ("suffix_array_dedup", suffix_array_dedup),
    ("benchmark_decontamination", benchmark_decontamination),
    ("best_fit_packing", best_fit_packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages and return the training sequences, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous_docs = docs
        docs = materialize(stage(spark, docs, sf_dir))
        release(previous_docs)
    return docs
