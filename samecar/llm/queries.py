"""Queries that run each operator on the full tables under a root directory, reducing large outputs to checksums.

The results are manifests: small enough to store alongside a corpus, and sufficient to check that two runs match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from samecar.llm import (
    bpe,
    exact_dedup,
    near_dedup,
    packing,
    quality,
    secret_scan,
    sharding,
    substring_dedup,
    toxicity,
    vector_search,
)
from samecar.llm.corpus import text_or_empty
from samecar.llm.tokenizer_files import read_tokenizer
from samecar.sources.tables import load_raw_table

SHARDS = 16
QUERY_EVERY = 100
NEIGHBOURS = 10
BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 0
# Predicates for the documents whose labels are held out of training, so that classifier accuracy can be measured.
QUALITY_HELD_OUT = "crc32(string(doc_id)) % 3 <=> 1"
TOXICITY_HELD_OUT = "crc32(string(doc_id)) % 5 <=> 0"


def shard_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Return each document's assignment in a deterministic shuffle into 16 shards of equal row count.

    Columns: `doc_id`, `size` (bytes of the text plus a separator), `text_crc32`, `law` (the balancing
    strategy), `shard`, `slot` and `grown_shard` (null, since adding a shard requires a full reshard).
    """
    size = F.octet_length(text_or_empty()).cast("long") + 1
    checksum = F.crc32(text_or_empty())
    doc_metadata = _load_documents(spark, root).select(
        "doc_id", size.alias("size"), checksum.alias("text_crc32")
    )
    return sharding.assign_shards(doc_metadata, SHARDS).selectExpr(
        *doc_metadata.columns,
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def secret_findings(spark: SparkSession, root: str) -> DataFrame:
    """Report the secrets detected in each document, without exposing their values.

    Columns: `doc_id`; `n_assign`, `n_access` and `n_hex`, the match counts of the known patterns; `base_sha256`,
    the digest of those matches' formatted spans; and `spans`, all secrets formatted as `kind:start:end`.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    return secret_scan.find_secrets(_load_documents(spark, root)).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in secret_scan.KNOWN_FORMS
        ),
        F.sha2(
            _format_records(
                filter_by_kind(*secret_scan.KNOWN_FORMS), "kind", "start", "end"
            ),
            256,
        ).alias("base_sha256"),
        _format_records("secrets", "kind", "start", "end").alias("spans"),
    )


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """Group exact duplicates by text, and mark the document with the largest id in each group as kept.

    Columns: `doc_id`, `keep_id`, `group_size`, `kept`, `text_sha256`.
    """
    duplicate_groups = exact_dedup.find_exact_duplicates(_load_documents(spark, root))
    return duplicate_groups.selectExpr(
        "doc_id", "keep_id", "group_size", "kept", "lower(hex(digest)) AS text_sha256"
    )


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Summarize each document after removing every 20-word window that duplicates an earlier one.

    Columns: `doc_id`, `n_words`, `n_removed`, `kept_sha256` (of the kept words joined by single spaces).
    """
    deduplicated = substring_dedup.remove_duplicate_substrings(
        _load_documents(spark, root)
    )
    normalized_text = F.trim(F.regexp_replace("text", r"\s{2,}|[\t-\r]", " "))
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Find the top 10 neighbours by inner product for each embedding whose id is divisible by 100.

    Columns: `query_id`, `rank`, `vec_id`, `score`.
    """
    embeddings = load_raw_table(spark, root, "embeddings")
    return vector_search.top_k(
        embeddings.filter(F.col("vec_id") % QUERY_EVERY == 0), embeddings, NEIGHBOURS
    )


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score the quality of each document with the model from `quality_model`.

    Columns: `doc_id`, `held_out`, `score` (0 to 1), `predicted` (1 if the score is at least 0.5).
    """
    scores = quality.score_quality(
        _load_documents(spark, root), quality_model(spark, root)
    )
    return scores.select(*_prediction_columns(QUALITY_HELD_OUT, quality.THRESHOLD))


def quality_model(spark: SparkSession, root: str) -> quality.QualityModel:
    """Learn word vectors from all documents, and fit the classifier on the two-thirds training split of `labels`."""
    return quality.fit_quality(
        _load_documents(spark, root),
        _load_training_labels(spark, root, "quality", QUALITY_HELD_OUT),
    )


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score the toxicity of each document with a model fitted on the four-fifths training split of `labels`.

    Columns: `doc_id`, `held_out`, `score` (0 to 1), `predicted` (1 if the score is at least 0.5) and `sentences`,
    the spans of the toxic sentences formatted as `start:end`.
    """
    docs = _load_documents(spark, root)
    model = toxicity.fit_toxicity(
        docs, _load_training_labels(spark, root, "toxic", TOXICITY_HELD_OUT)
    )
    return toxicity.score_toxicity(docs, model).select(
        *_prediction_columns(TOXICITY_HELD_OUT, toxicity.THRESHOLD),
        _format_records("sentences", "start", "end").alias("sentences"),
    )


def packed_sequences(
    spark: SparkSession, root: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Split the documents into chunks of at most 1024 tokens, each of which is a complete training sequence.

    Columns: `doc_id`, `start`, `length`, `ids_crc32`, `doc_tokens`, `sequence_id`, `offset` (in the sequence).
    """
    tokenizer = read_tokenizer(BYTE_TOKENIZER, tokenizer_folder)
    return packing.pack_documents(
        _load_documents(spark, root), tokenizer, END_OF_DOCUMENT
    ).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def token_round_trip(
    spark: SparkSession, root: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Encode each document with the BPE automaton and decode it again.

    Columns: `doc_id`, `n_tokens`, `ids_sha256` (of the decimal ids joined by spaces), `decoded_sha256`.
    """
    return bpe.round_trip(
        _load_documents(spark, root), read_tokenizer(WORD_TOKENIZER, tokenizer_folder)
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Cluster near-duplicate documents whose four-word shingle sets have a Jaccard similarity of at least 0.8.

    Columns: `doc_id`, `n_shingles`, `component_id`, `kept`.
    """
    return near_dedup.find_near_duplicates(
        _load_documents(spark, root), near_dedup.SimilarityConfig(shingle_words=4)
    )


def _load_documents(spark: SparkSession, root: str) -> DataFrame:
    return load_raw_table(spark, root, "documents")


def _load_training_labels(
    spark: SparkSession, root: str, column: str, held_out: str
) -> DataFrame:
    return (
        load_raw_table(spark, root, "labels")
        .filter(f"NOT ({held_out})")
        .selectExpr("doc_id", f"{column} AS label")
    )


def _prediction_columns(held_out: str, threshold: float) -> list[Column]:
    predicted = (F.col("score") >= threshold).cast("int")
    return [
        F.col("doc_id"),
        F.expr(held_out).alias("held_out"),
        F.col("score"),
        predicted.alias("predicted"),
    ]


def _format_records(records: Column | str, *fields: str) -> Column:
    return F.array_join(
        F.transform(
            records, lambda record: F.concat_ws(":", *(record[name] for name in fields))
        ),
        ",",
    )
