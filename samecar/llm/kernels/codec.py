"""Encode and decode full texts with a `TokenAutomaton`."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from samecar.llm.kernels.arrays import counts_to_offsets, split_by_size
from samecar.llm.kernels.automaton import TokenAutomaton
from samecar.llm.kernels.text import WHITESPACE, slice_batches
from samecar.llm.kernels.word_cache import WordCache

ENCODED_SCHEMA = pa.schema({"doc_id": pa.int64(), "ids": pa.list_(pa.int32())})
DECODED_SCHEMA = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
ROUND_TRIP_SCHEMA = pa.unify_schemas([ENCODED_SCHEMA, DECODED_SCHEMA])
AUTOMATON_STEP_BYTES = 1 << 18
IDS_PER_STEP = 1 << 19
# The automaton treats each added token as a single symbol, represented by a code point above the byte alphabet.
FIRST_ADDED_SYMBOL = 0x200


class Codec:
    """A byte-level BPE tokenizer that drops whitespace, compiled from its JSON `definition`.

    The `tokenizers` library handles only normalization and pre-tokenization, so that both use its Unicode tables.
    """

    def __init__(self, definition: str):
        config = json.loads(definition)
        tokenizer = Tokenizer.from_str(definition)
        self.normalizer = tokenizer.normalizer
        self.splitter = tokenizer.pre_tokenizer
        model = config["model"]
        added = {token["content"]: token["id"] for token in config["added_tokens"]}
        self._require_supported(config)
        self.added_symbols = {
            token: chr(FIRST_ADDED_SYMBOL + index) for index, token in enumerate(added)
        }
        self.added_pattern = re.compile(
            f"({'|'.join(map(re.escape, sorted(added, key=len, reverse=True))) or '(?!)'})"
        )

        vocabulary = model["vocab"]
        suffix = model["end_of_word_suffix"] or ""
        # Each character has two ids: column 0 within a word and column 1 at the end of a word.
        self.symbol_ids = np.full((FIRST_ADDED_SYMBOL + len(added), 2), -1)
        for character in pre_tokenizers.ByteLevel.alphabet():
            self.symbol_ids[ord(character)] = (
                vocabulary[character],
                vocabulary[character + suffix],
            )
        for token, symbol in self.added_symbols.items():
            self.symbol_ids[ord(symbol)] = added[token]
        symbols = np.unique(self.symbol_ids[self.symbol_ids >= 0]).tolist()
        self.automaton = TokenAutomaton(symbols, _merge_ids(model, symbols))
        id_to_token = {
            token_id: token for token, token_id in (vocabulary | added).items()
        }
        self.labels = pa.array(
            [id_to_token.get(token_id) for token_id in range(max(id_to_token) + 1)],
            pa.string(),
        )

    def encode_runs(self, segments: pa.Array) -> pa.LargeListArray:
        """Return the token ids for each whitespace-delimited text segment."""
        chunk_ranges = split_by_size(
            pc.binary_length(segments).to_numpy(), AUTOMATON_STEP_BYTES
        )
        return pa.concat_arrays(
            [self._encode_each(segments[start:end]) for start, end in chunk_ranges]
        )

    def decode(self, sequences: pa.Array) -> pa.Array:
        """Decode each id sequence to a string of space-separated tokens. Null and unknown ids are skipped."""
        ids = sequences.flatten().fill_null(-1).to_numpy()
        tokens = self.labels.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self.labels)))
        )
        valid_offsets = counts_to_offsets(
            tokens.is_valid().to_numpy(zero_copy_only=False)
        )
        offsets = valid_offsets[counts_to_offsets(_lengths(sequences))]
        return pc.binary_join(
            pa.LargeListArray.from_arrays(offsets, tokens.drop_null()), " "
        )

    def _encode_each(self, segments: pa.Array) -> pa.LargeListArray:
        word_lists = [
            self._words(segment) for segment in segments.to_numpy(zero_copy_only=False)
        ]
        words = list(chain.from_iterable(word_lists))
        lengths = np.fromiter(map(len, words), np.int64)
        code_points = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        is_word_end = np.zeros(len(code_points), np.int64)
        is_word_end[np.cumsum(lengths) - 1] = 1
        ids, offsets = self.automaton.encode(
            self.symbol_ids[code_points, is_word_end], lengths
        )
        return pa.LargeListArray.from_arrays(
            offsets[counts_to_offsets(list(map(len, word_lists)))], ids.astype(np.int32)
        )

    def _words(self, text: str) -> list[str]:
        words = []
        for part in self.added_pattern.split(text):
            if part in self.added_symbols:
                words.append(self.added_symbols[part])
            else:
                normalized = (
                    self.normalizer.normalize_str(part)
                    if self.normalizer is not None
                    else part
                )
                words += [
                    word for word, _ in self.splitter.pre_tokenize_str(normalized)
                ]
        return words

    def _require_supported(self, config: dict) -> None:
        model = config["model"]
        unsupported_options = [
            model.get(name)
            for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
        ]
        for token in config["added_tokens"]:
            unsupported_options += [
                token[name]
                for name in ("lstrip", "rstrip", "single_word", "normalized")
            ]
        if model["type"] != "BPE" or config["decoder"] or any(unsupported_options):
            raise ValueError(
                "Only plain BPE tokenizers without a decoder can be compiled"
            )
        probe = self.splitter is not None and self.splitter.pre_tokenize_str(
            f"a{WHITESPACE.decode()}é"
        )
        if not probe or [word for word, _ in probe] != ["a", "Ã©"]:
            raise ValueError(
                "The tokenizer must drop white space and spell words in bytes"
            )


def encode_batches(
    batches: Iterator[pa.RecordBatch], codec: Codec
) -> Iterator[pa.RecordBatch]:
    """Encode batches of (`doc_id`, `text`) to (`doc_id`, `ids`)."""
    cache = WordCache()
    for batch in slice_batches(batches):
        segments = pc.ascii_split_whitespace(batch["text"])
        ids = cache.ids_of(
            segments.values, segments.offsets.to_numpy(), codec.encode_runs
        )
        yield pa.record_batch([batch["doc_id"], ids], ENCODED_SCHEMA)


def decode_batches(
    batches: Iterator[pa.RecordBatch], codec: Codec
) -> Iterator[pa.RecordBatch]:
    """Decode batches of (`doc_id`, `ids`) to (`doc_id`, `text`)."""
    for batch in batches:
        for start, end in split_by_size(_lengths(batch["ids"]), IDS_PER_STEP):
            yield pa.record_batch(
                [batch["doc_id"][start:end], codec.decode(batch["ids"][start:end])],
                DECODED_SCHEMA,
            )


def round_trip_batches(
    batches: Iterator[pa.RecordBatch], codec: Codec
) -> Iterator[pa.RecordBatch]:
    """Encode and decode batches of (`doc_id`, `text`), yielding (`doc_id`, `ids`, decoded `text`)."""
    for batch in encode_batches(batches, codec):
        yield batch.append_column("text", codec.decode(batch["ids"]))


def _merge_ids(model: dict, symbols: list[int]) -> list[tuple[int, int, int]]:
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    merges = [
        tuple(model["vocab"][token] for token in (left, right, left + right))
        for left, right in pairs
    ]
    known_ids = set(symbols)
    for left, right, merged in merges:
        if left not in known_ids or right not in known_ids or merged in known_ids:
            raise ValueError("Each merge must make a new token from two earlier ones")
        known_ids.add(merged)
    return merges


def _lengths(sequences: pa.Array) -> np.ndarray:
    return pc.list_value_length(sequences).fill_null(0).to_numpy()
