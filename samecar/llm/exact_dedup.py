"""Skew-tolerant exact deduplication of documents.

Texts are compared by SHA-256 digest without normalization, and null is treated as empty. Among duplicates, the
row with the largest `doc_id` is kept; null ids sort lowest.

Shuffling by digest would send all duplicates of a frequent text to one task. To avoid this skew, Misra-Gries
summaries identify candidate heavy hitters, and an exact count verifies them and selects the id to keep. This
bounded table is broadcast so that their duplicates are resolved map-side. Only the remaining digests are
shuffled, and none of them accounts for more than 1 / (`counters` + 1) of the rows.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from samecar.llm import corpus
from samecar.llm.kernels import heavy_hitters
from samecar.runtime import materialize, materialize_counted

HEAVY_HITTER_COUNTERS = 10_000


def find_exact_duplicates(
    docs: DataFrame, counters: int = HEAVY_HITTER_COUNTERS
) -> DataFrame:
    """Return `doc_id`, `keep_id` (the group's retained id), `group_size`, `kept` and text `digest` for each row.

    All rows with the same id and text as the retained row count toward `group_size` and are marked `kept`.
    """
    digests_df, row_count = materialize_counted(
        _hash_documents(docs).select("doc_id", "digest")
    )
    frequent_df = F.broadcast(find_frequent_texts(digests_df, row_count, counters))
    window = Window.partitionBy("digest")
    infrequent_df = digests_df.join(frequent_df, "digest", "left_anti").select(
        "*",
        F.max("doc_id").over(window).alias("keep_id"),
        F.count("*").over(window).alias("group_size"),
    )
    return (
        digests_df.join(frequent_df, "digest")
        .unionByName(infrequent_df)
        .selectExpr(
            "doc_id", "keep_id", "group_size", "doc_id <=> keep_id AS kept", "digest"
        )
    )


def drop_exact_duplicates(
    docs: DataFrame, counters: int = HEAVY_HITTER_COUNTERS
) -> DataFrame:
    """Return exactly one row per distinct text, preserving all columns of `docs`."""
    hashed_df = _hash_documents(docs)
    frequent_df = find_frequent_texts(
        *materialize_counted(hashed_df.select("doc_id", "digest")), counters
    )
    candidates_df = hashed_df.join(F.broadcast(frequent_df), "digest", "left").filter(
        "group_size IS NULL OR doc_id <=> keep_id"
    )
    row_number = F.row_number().over(
        Window.partitionBy("digest").orderBy(F.desc("doc_id"))
    )
    return (
        candidates_df.withColumn("place", row_number)
        .filter("place = 1")
        .select("row.*")
    )


def find_frequent_texts(
    digests_df: DataFrame, row_count: int, counters: int
) -> DataFrame:
    """Return `digest`, `keep_id` and `group_size` for duplicated texts exceeding 1 / (`counters` + 1) of the rows.

    `digests_df` has `row_count` rows of `doc_id` and `digest`. The result has at most `counters` rows.
    """
    summarize_fn = partial(heavy_hitters.summarize, counters=counters)
    summaries_df = digests_df.select("digest").mapInArrow(
        summarize_fn, "digest binary, weight long"
    )
    merged_df = summaries_df.groupBy("digest").agg(F.sum("weight").alias("weight"))
    candidates_df = merged_df.orderBy(F.desc("weight"), "digest").limit(counters)
    return materialize(
        digests_df.join(F.broadcast(candidates_df), "digest", "left_semi")
        .groupBy("digest")
        .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        .filter(F.col("group_size") > max(1, row_count // (counters + 1)))
    )


def _hash_documents(docs: DataFrame) -> DataFrame:
    return corpus.wrap_documents(docs).select(
        "doc_id", F.unhex(F.sha2("text", 256)).alias("digest"), "row"
    )
