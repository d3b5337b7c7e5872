"""Tokenize documents with a byte-level tokenizer and split the token ids into pieces with power-of-two lengths."""

from __future__ import annotations

import os
import string
from array import array
from collections.abc import Container, Iterator

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from samecar.llm.kernels.arrays import counts_to_offsets, sorted_unique
from samecar.llm.kernels.text import slice_batches, to_string_array, to_utf8_buffer
from samecar.llm.kernels.word_cache import WordCache

PIECE_SCHEMA = pa.schema(
    {
        "key": pa.int64(),
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "length": pa.int64(),
        "doc_tokens": pa.int64(),
        "ids": pa.binary(),
    }
)
WORDS_PER_LINE = 256
LINES_PER_CALL = 64
LETTERS = string.ascii_letters.encode()
PUNCTUATION = string.punctuation.encode()
# Possible UTF-8 lead bytes of whitespace and control characters.
WHITESPACE_LEAD_BYTES = bytes([*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])


class WordwiseTokenizer:
    """Wraps a byte-level `tokenizers` model with a cache so that each distinct word is encoded only once.

    These models always start a new token at a space followed by anything other than whitespace or an added token,
    at punctuation after a letter, and after a single newline. Texts can therefore be split at these boundaries and
    the segments encoded independently.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        vocabulary = self.tokenizer.get_vocab()
        self.token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int32)
        self.token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        start_bytes, punct_bytes = set(range(256)) - set(WHITESPACE_LEAD_BYTES), set(
            PUNCTUATION
        )
        for token_id, token in self.tokenizer.get_added_tokens_decoder().items():
            content = token.content.encode()
            self.token_bytes[token_id] = len(content)
            start_bytes, punct_bytes = start_bytes - {content[0]}, punct_bytes - set(
                content
            )
        self.openers, self.marks, self.letters = (
            _build_byte_lookup(byte_values)
            for byte_values in (start_bytes, punct_bytes, LETTERS)
        )
        self.cache = WordCache()

    def encode(self, texts: pa.Array) -> pa.LargeListArray:
        """Return the token ids of each text."""
        data, offsets = to_utf8_buffer(texts)
        can_start_word, is_punct, is_letter = (
            _in_byte_set(data, lookup)
            for lookup in (self.openers, self.marks, self.letters)
        )
        is_boundary = self._spaced(data, offsets)
        is_boundary[1:-1] |= is_letter[:-1] & is_punct[1:]
        is_boundary[2:-1] |= (
            is_punct[:-2]
            & (np.frombuffer(data, np.uint8)[1:-1] == ord("\n"))
            & can_start_word[2:]
        )
        is_boundary[offsets] = True
        bounds = np.flatnonzero(is_boundary)
        return self.cache.ids_of(
            to_string_array(data, bounds),
            np.searchsorted(bounds, offsets),
            self._encode_each,
        )

    def _spaced(self, data: bytes, offsets: np.ndarray) -> np.ndarray:
        """Return a mask of the spaces that start a token regardless of preceding text, with an extra end entry."""
        is_start = np.zeros(len(data) + 1, bool)
        is_start[:-2] = (np.frombuffer(data, np.uint8)[:-1] == ord(" ")) & _in_byte_set(
            data, self.openers
        )[1:]
        is_start[offsets - 1] = False
        return is_start

    def _encode_each(self, words: pa.Array) -> pa.LargeListArray:
        """Encode words in bulk by concatenating them into lines. A word with no leading space must start a line."""
        data, offsets = to_utf8_buffer(words)
        forced_starts = offsets[~self._spaced(data, offsets)[offsets]]
        line_starts = sorted_unique(
            np.concatenate([offsets[::WORDS_PER_LINE], forced_starts])
        )
        lines = (
            to_string_array(data, line_starts).to_numpy(zero_copy_only=False).tolist()
        )
        ids = array("i")
        for start in range(0, len(lines), LINES_PER_CALL):
            line_batch = lines[start : start + LINES_PER_CALL]
            for encoding in self.tokenizer.encode_batch_fast(
                line_batch, add_special_tokens=False
            ):
                ids.fromlist(encoding.ids)
        ids = np.array(ids, np.int32)
        return pa.LargeListArray.from_arrays(
            np.searchsorted(counts_to_offsets(self.token_bytes[ids]), offsets), ids
        )


def _build_byte_lookup(byte_values: Container[int]) -> bytes:
    return bytes(byte in byte_values for byte in range(256))


def _in_byte_set(data: bytes, byte_set: bytes) -> np.ndarray:
    return np.frombuffer(data.translate(byte_set), bool)


def cut_documents(
    batches: Iterator[pa.RecordBatch], definition: str, end_id: int, longest: int
) -> Iterator[pa.RecordBatch]:
    """Tokenize each document (`key`, `doc_id`, `text`), append `end_id` and split the token ids into pieces."""
    # Spark already runs a task on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = WordwiseTokenizer(definition)
    for batch in slice_batches(batches):
        encoded = tokenizer.encode(batch["text"])
        bounds = encoded.offsets.to_numpy()
        ids = np.insert(encoded.values.to_numpy(), bounds[1:], end_id).astype("<u4")
        doc_tokens = np.diff(bounds) + 1
        doc_idx, lengths = split_binary_pieces(doc_tokens, longest)
        offsets = counts_to_offsets(lengths)
        starts = offsets[:-1] - counts_to_offsets(doc_tokens)[doc_idx]
        packed_ids = to_string_array(ids.tobytes(), 4 * offsets).view(pa.large_binary())
        doc_keys = batch.select(["key", "doc_id"]).take(doc_idx)
        yield pa.record_batch(
            [*doc_keys.columns, starts, lengths, doc_tokens[doc_idx], packed_ids],
            PIECE_SCHEMA,
        )


def split_binary_pieces(
    doc_tokens: np.ndarray, longest: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the document index and length of each piece.

    Each document is split into as many pieces of length `longest` as fit, and the remainder into powers of two.
    """
    lengths = longest >> np.arange(longest.bit_length())
    counts = doc_tokens[:, None] // lengths
    counts[:, 1:] %= 2
    doc_idx, length_idx = np.divmod(
        np.repeat(np.arange(counts.size), counts.ravel()), len(lengths)
    )
    return doc_idx, lengths[length_idx]
