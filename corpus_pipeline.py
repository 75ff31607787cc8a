"""Corpus preprocessing pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the corpus directory. Every stage except
the last preserves the ``documents`` schema.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hooplake.llm import jaccard, language, packing, quality, secret_scan
from hooplake.llm.corpus import read_corpus
from hooplake.sources.scratch import IterationStateStore


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including null and empty documents."""
    return quality.filter_by_quality(docs)


def drop_unidentified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language identifier on labelled documents and keep documents at least half in one known language."""
    return language.filter_by_language(docs, language.fit(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id per connected component, linking at 80% Jaccard similarity on five-word shingles."""
    return jaccard.deduplicate_documents(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars`` without dropping any documents."""
    return secret_scan.redact(docs).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document chunk's token ids and its position in a sequence of at most 1024 tokens."""
    return packing.build_packing_plan(docs)


STAGES = [
    ("quality_rules", drop_low_quality),
    ("language_id", drop_unidentified),
    ("jaccard_join", drop_near_duplicates),
    ("secret_scan", mask_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared checkpoint directory."""
    docs = read_corpus(spark, sf_dir)
    state_store = IterationStateStore()
    for _, stage in STAGES:
        docs, _ = state_store.advance(stage(spark, docs, sf_dir), rows=F.count("*"))
    return docs
