"""Split documents into training sequences that need no padding and never cross document boundaries.

Each document is split by the binary decomposition of its token count, so every chunk has a power-of-two length
and forms its own sequence. Sequences are bucketed by length, so a trainer can sample batches with a constant
number of tokens from each bucket (Pouransari et al., "Dataset decomposition", 2024).
"""

from __future__ import annotations

import json
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from samecar.llm import corpus
from samecar.llm.kernels import pieces
from samecar.sources.tables import COMPRESSION

LONGEST_SEQUENCE = 1024


def pack_documents(
    docs: DataFrame, tokenizer: str, end_id: int, longest: int = LONGEST_SEQUENCE
) -> DataFrame:
    """Return one row per training sequence. `tokenizer` is the JSON definition of a byte-level tokenizer.

    `end_id` is appended to each document's token ids, so a null or empty text yields one single-token sequence.
    Duplicate rows are packed separately. Columns: `sequence_id`, `offset` (always 0, as each chunk fills its
    sequence), `length` (the bucket), `ids` (little-endian uint32), their checksum `ids_crc32`, `doc_id`, `start`
    (token offset within the document) and `doc_tokens`.

    Sequence ids are consecutive from 0. Each bucket gets a contiguous id range, in ascending order of length.
    Sequences are shuffled within each bucket, in an order that does not depend on the partitioning.
    """
    if longest < 1 or longest.bit_count() != 1:
        raise ValueError("The longest sequence must be a power of two")
    _require_byte_level(json.loads(tokenizer))
    split_fn = partial(
        pieces.cut_documents, definition=tokenizer, end_id=end_id, longest=longest
    )
    sequences = (
        corpus.wrap_documents_with_key(docs)
        .select("key", "doc_id", "text")
        .mapInArrow(split_fn, from_arrow_schema(pieces.PIECE_SCHEMA))
    )
    with_checksums = corpus.materialize_and_release_shuffles(
        sequences.withColumn("ids_crc32", F.crc32("ids"))
    )
    bucketed, _ = corpus.assign_row_numbers(
        with_checksums, ["key", "start"], "sequence_id", by=["length"]
    )
    return bucketed.selectExpr(
        "sequence_id",
        "0L AS offset",
        "length",
        "ids",
        "ids_crc32",
        "doc_id",
        "start",
        "doc_tokens",
    )


def write_buckets(sequences: DataFrame, path: str) -> None:
    """Write the sequences as Parquet, partitioned by `length`. `path` must not already exist."""
    sequences.write.partitionBy("length").parquet(path, compression=COMPRESSION)


def _require_byte_level(definition: dict) -> None:
    """Raise ValueError if the tokenizer's ids for a word could depend on the surrounding text."""
    pre_tokenizer = definition["pre_tokenizer"] or {}
    splits_words = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    added_tokens = definition["added_tokens"]
    is_whitespace_sensitive = any(
        t["lstrip"] or t["rstrip"] or t["single_word"] or {*t["content"]} & {*" \n"}
        for t in added_tokens
    )
    if (
        not splits_words
        or pre_tokenizer["add_prefix_space"]
        or definition["normalizer"]
        or is_whitespace_sensitive
    ):
        raise ValueError(
            "Packing needs a byte-level tokenizer that neither normalizes text nor adds or strips spaces"
        )
