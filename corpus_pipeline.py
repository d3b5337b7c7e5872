"""Training data pipeline: quality filtering, exact and near deduplication, secret masking and sequence packing.

Each stage takes a SparkSession, the previous stage's output and the root directory of the tables. Every stage
but the last preserves its input schema. Cheap filters run first to reduce the input to the expensive stages.
Secrets are masked after deduplication so that masking cannot turn distinct texts into duplicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from samecar.llm import (
    corpus,
    exact_dedup,
    near_dedup,
    packing,
    quality,
    queries,
    secret_scan,
)
from samecar.llm.tokenizer_files import read_tokenizer
from samecar.sources.tables import load_raw_table


def keep_good_prose(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the labelled documents in `sf_dir`.

    Null and empty texts are scored like any other. If there are no labels, no documents are dropped.
    """
    return quality.drop_low_quality(docs, queries.quality_model(spark, sf_dir))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest id. Null text is treated as empty."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster (5-word shingles, threshold 0.8) and all texts with no words."""
    return near_dedup.drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets and update `n_chars`, if present, on the affected rows. Other rows are unchanged."""
    return secret_scan.mask_secrets(
        docs, length_column="n_chars" if "n_chars" in docs.columns else None
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into training sequences of token ids. Null or empty text yields only an end-of-document token."""
    return packing.pack_documents(
        docs, read_tokenizer(queries.BYTE_TOKENIZER), queries.END_OF_DOCUMENT
    )


STAGES = [
    ("quality_classifier", keep_good_prose),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("secret_scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each output as Parquet in the shared directory."""
    docs = load_raw_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = corpus.materialize_and_release_shuffles(stage(spark, docs, sf_dir))
    return docs
