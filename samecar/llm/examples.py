"""Sample a size-limited set of labelled documents for classifier training."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from samecar.llm import corpus

MAX_EXAMPLES = 40_000
MAX_EXAMPLE_BYTES = 256 << 20


def sample_labelled_documents(
    docs: DataFrame, labels_df: DataFrame, max_examples: int, max_bytes: int
) -> DataFrame:
    """Return `label` and full `text` for up to `max_examples` documents totalling at most `max_bytes` of text.

    `labels_df` has `doc_id` and `label`. Labels other than 0 and 1 are ignored, as are ids with conflicting labels
    or no matching document. Documents are sampled by id hash, and the `draw` column is a deterministic sort key.
    """
    by_doc = (
        labels_df.select("doc_id", F.col("label").cast("int"))
        .filter("label IN (0, 1)")
        .groupBy("doc_id")
    )
    valid_df = by_doc.agg(
        F.min("label").alias("label"), F.max("label").alias("highest")
    ).filter("label = highest")
    sizes_df = (
        corpus.wrap_documents(docs)
        .groupBy("doc_id")
        .agg(F.expr("count(*) n"), F.expr("sum(octet_length(text)) bytes"))
    )
    eligible_df = sizes_df.filter(f"n <= {max_examples} AND bytes <= {max_bytes}").join(
        valid_df, "doc_id"
    )
    sample = (
        eligible_df.orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
        .toArrow()
    )
    in_budget = (np.cumsum(sample["n"].to_numpy()) <= max_examples) & (
        np.cumsum(sample["bytes"].to_numpy()) <= max_bytes
    )
    sample_df = docs.sparkSession.createDataFrame(
        sample.select(["doc_id", "label"]).slice(0, in_budget.sum())
    )
    examples_df = corpus.wrap_documents(docs).join(F.broadcast(sample_df), "doc_id")
    return examples_df.select(
        F.xxhash64("doc_id", "text").alias("draw"), "label", "text"
    )
