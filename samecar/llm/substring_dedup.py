"""Deduplicate passages within and across documents, keeping the first occurrence of each.

1. Fingerprint every window of words and bucket by fingerprint. Within a bucket, link each duplicate window to an
   earlier one, then merge contiguous links into passages.
2. Extract the text of each passage from the source document that contains the earlier occurrence.
3. For each shard of the corpus, compile the phrases linked to its documents into Aho-Corasick automata and scan
   the documents with them. This verifies the phrases word for word and locates all their occurrences.

No word is removed based on a hash match alone. No automaton holds the phrases of the whole corpus, and each
document is scanned only by its own shard's automata, so the work scales linearly with corpus size.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from samecar.llm import corpus
from samecar.llm.kernels import phrases, windows
from samecar.llm.kernels.parcels import PACKED_RECORDS_SCHEMA

WINDOW_WORDS = 20
TEXT_BYTES_PER_BUCKET = 6 << 20
PASSAGE_COLUMNS = ["source", "first", "stop"]


def remove_duplicate_substrings(
    docs: DataFrame,
    window_words: int = WINDOW_WORDS,
    bucket_bytes: int = TEXT_BYTES_PER_BUCKET,
) -> DataFrame:
    """Remove every word in a window that also occurs in a document with a smaller id or earlier in the same one.

    Words are split on ASCII whitespace and compared without normalisation. Duplicates are detected in the original
    input, before any removal. For every row, returns `doc_id`, the remaining `text` with its original whitespace,
    `n_words`, `n_removed` and the `removed` spans (`start` and exclusive `end`, in words).

    Null text is returned as an empty string, and text shorter than a window is unchanged. Rows with null or
    duplicate ids are ordered by `corpus.with_key`, so one of several identical rows keeps its text.
    """
    if window_words < 1:
        raise ValueError("A window must have at least one word")
    keyed_df = corpus.wrap_documents_with_key(docs).select("key", "doc_id", "text")
    duplicate_passages = corpus.materialize_and_release_shuffles(
        _find_duplicate_passages(keyed_df, window_words, bucket_bytes)
    )
    passages_by_source = duplicate_passages.groupBy("source").agg(
        F.collect_set(F.struct("first", "stop")).alias("passages")
    )
    source_docs = keyed_df.selectExpr("key AS source", "text").join(
        passages_by_source, "source"
    )
    source_phrases = corpus.materialize_and_release_shuffles(
        source_docs.mapInArrow(phrases.cut_phrases, from_arrow_schema(phrases.PHRASES))
    )
    grouped_phrases = duplicate_passages.join(source_phrases, PASSAGE_COLUMNS).groupBy(
        "key"
    )
    phrases_by_doc = grouped_phrases.agg(
        F.collect_list(F.struct(*PASSAGE_COLUMNS, "phrase")).alias("phrases")
    )
    cleaned_df = keyed_df.join(phrases_by_doc, "key", "left").mapInArrow(
        phrases.remove_phrases, from_arrow_schema(phrases.CLEANED)
    )
    return cleaned_df.withColumn("text", F.col("text").cast("string"))


def _find_duplicate_passages(
    keyed_df: DataFrame, window_words: int, bucket_bytes: int
) -> DataFrame:
    """Return the passages (`source`, `first` word, `stop` word) duplicated by each document `key`.

    Links with the same offset and adjacent or overlapping windows belong to one passage. Windows in a range of
    `window_words` + 1 start positions always touch, so an aggregation merges them and no passage exceeds two windows.
    """
    text_bytes = keyed_df.select(F.sum(F.octet_length("text"))).first()[0] or 0
    fingerprint_windows = partial(
        windows.sight_windows,
        width=window_words,
        buckets=text_bytes // bucket_bytes + 1,
    )
    packed_records = keyed_df.select("key", "text").mapInArrow(
        fingerprint_windows, from_arrow_schema(PACKED_RECORDS_SCHEMA)
    )
    links = packed_records.groupBy("address").applyInArrow(
        windows.link_bucket, from_arrow_schema(windows.LINKS)
    )
    return (
        links.groupBy(
            "key",
            "source",
            F.expr("start - source_start"),
            F.expr(f"source_start div {window_words + 1}"),
        )
        .agg(
            F.min("source_start").alias("first"),
            (F.max("source_start") + window_words).alias("stop"),
        )
        .select("key", *PASSAGE_COLUMNS)
        .distinct()
    )
