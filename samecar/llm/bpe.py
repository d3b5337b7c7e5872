"""BPE encoding and decoding using a compiled automaton instead of a merge loop.

The merges are compiled once (see `kernels.automaton`) into lookup tables whose size depends only on the
vocabulary. Tasks use them to encode each distinct word in a batch slice, with no shuffle. Token ids and decoded
texts match the `tokenizers` library when it does not add or skip special tokens, truncate or pad.
"""

from __future__ import annotations

from functools import lru_cache, partial

from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from samecar.llm import corpus
from samecar.llm.kernels import codec


@lru_cache(maxsize=2)
def compile_tokenizer(tokenizer: str) -> codec.Codec:
    """Compile a JSON tokenizer definition. Raises `ValueError` unless it is plain byte-level BPE dropping whitespace."""
    return codec.Codec(tokenizer)


def encode_documents(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Tokenize each row, returning `doc_id` and `ids`. Null, empty or blank text yields an empty array."""
    encode_fn = partial(codec.encode_batches, codec=compile_tokenizer(tokenizer))
    return (
        corpus.wrap_documents(docs)
        .drop("row")
        .mapInArrow(encode_fn, from_arrow_schema(codec.ENCODED_SCHEMA))
    )


def decode_documents(encoded_df: DataFrame, tokenizer: str) -> DataFrame:
    """Decode (`doc_id`, `ids`) rows to (`doc_id`, `text`). Null and unknown token ids are skipped."""
    decode_fn = partial(codec.decode_batches, codec=compile_tokenizer(tokenizer))
    sequences_df = encoded_df.selectExpr(
        "bigint(doc_id) AS doc_id", "CAST(ids AS array<bigint>) AS ids"
    )
    return sequences_df.mapInArrow(decode_fn, from_arrow_schema(codec.DECODED_SCHEMA))


def round_trip(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Encode and decode in one pass, returning `doc_id`, `ids` and the decoded `text` a model would train on."""
    map_fn = partial(codec.round_trip_batches, codec=compile_tokenizer(tokenizer))
    return (
        corpus.wrap_documents(docs)
        .drop("row")
        .mapInArrow(map_fn, from_arrow_schema(codec.ROUND_TRIP_SCHEMA))
    )
