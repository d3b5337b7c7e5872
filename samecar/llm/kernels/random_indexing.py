"""Build word vectors with random indexing (Kanerva, Kristoferson and Holst, 2000) and pool them per document.

Words are hashed to a fixed number of slots, so the embedding table does not grow with the corpus. Each slot has
a sparse random *index vector*. Its *context vector* is the sum of the index vectors of all its neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

from samecar.llm.kernels.arrays import expand_counts, mix64
from samecar.llm.kernels.text import WHITESPACE, slice_batches, tokenize, to_utf8_buffer

SLOTS = 1 << 15
DIMENSIONS = 64
SIGNS = (1, -1, 1, -1)
POOLED_SIZE = 4 * (DIMENSIONS + 1) + 1
WORDS_PER_STEP = 4096
# Lookback window, in words, for detecting repeats. A larger window would penalize long texts.
REPEAT_WORDS = 100
# Each task splits its partial sums into this many parts so that they can be aggregated in parallel.
PARTS = 256
PART_SIZE = SLOTS * DIMENSIONS // PARTS
CONTEXT_SUM_SCHEMA = pa.schema({"part": pa.int32(), "sums": pa.binary()})


def _classify_byte(byte: int) -> int:
    """Return a byte's token class. Case, numbers, punctuation and newlines are kept because they signal quality."""
    if byte in WHITESPACE:
        return int(byte == ord("\n"))
    return 2 if byte >= 0x80 or chr(byte).isalpha() else 3 if chr(byte).isdigit() else 4


BYTE_CLASSES = bytes(map(_classify_byte, range(256)))


def sum_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute integer context vectors for one partition's texts, split into `PARTS` rows."""
    sums = np.zeros(SLOTS * DIMENSIONS, np.int64)
    index_dims = _index_dimensions()
    for batch in slice_batches(batches):
        slots, bounds = _hash_words_to_slots(batch["text"])
        has_left_neighbour = np.ones(len(slots) + 1, bool)
        has_left_neighbour[bounds] = False
        idx = np.flatnonzero(has_left_neighbour)
        for offsets, neighbours in (slots[idx] * DIMENSIONS, slots[idx - 1]), (
            slots[idx - 1] * DIMENSIONS,
            slots[idx],
        ):
            for dims, sign in zip(index_dims, SIGNS):
                np.add.at(sums, offsets + dims[neighbours], sign)
    if sums.any():
        yield pa.record_batch(
            [range(PARTS), list(map(_pack_sums, np.split(sums, PARTS)))],
            CONTEXT_SUM_SCHEMA,
        )


def add_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Aggregate the partial sums of one `part`."""
    total = np.zeros(PART_SIZE, np.int64)
    for batch in batches:
        part = batch["part"][:1]
        for sums in batch["sums"]:
            total += _unpack_sums(sums.as_py())
    yield pa.record_batch([part, [_pack_sums(total)]], CONTEXT_SUM_SCHEMA)


def build_word_vectors(context_sums: pa.Table) -> np.ndarray:
    """Return each slot's embedding: its normalized context vector (usage) plus its index vector (identity)."""
    contexts = np.zeros((PARTS, PART_SIZE), np.float32)
    for part, sums in zip(context_sums["part"].to_pylist(), context_sums["sums"]):
        contexts[part] = _unpack_sums(sums.as_py())
    vectors = contexts.reshape(SLOTS, DIMENSIONS)
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
    for dims, sign in zip(_index_dimensions(), SIGNS):
        vectors[np.arange(SLOTS), dims] += sign / len(SIGNS) ** 0.5
    return vectors


def pool_word_vectors(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Pool each text's word vectors into one feature row. Texts with no words get a row of zeros.

    A row holds the four vectors from `_compute_pooled_stats`, their norms, and 1 / sqrt(word count), which indicates
    how noisy the other features are. All features converge as a text grows, so texts much longer than any training
    example are scored consistently.
    """
    slots, bounds = _hash_words_to_slots(texts)
    is_novel = ~_flag_repeats(slots, bounds)
    pooled = np.zeros((len(texts), POOLED_SIZE), np.float32)
    for row, (start, end) in zip(pooled, pairwise(bounds.tolist())):
        if end > start:
            stats = _compute_pooled_stats(
                slots[start:end], is_novel[start:end], vectors
            )
            row[:] = np.concatenate(
                [stats.ravel(), np.linalg.norm(stats, axis=1), [(end - start) ** -0.5]]
            )
    return pooled


def _compute_pooled_stats(
    slots: np.ndarray, is_novel: np.ndarray, vectors: np.ndarray
) -> np.ndarray:
    """Return the word vectors' mean, standard deviation, mean square with repeats zeroed, and mean adjacent product."""
    sums = np.zeros((4, DIMENSIONS))
    for start in range(0, len(slots), WORDS_PER_STEP):
        chunk_with_next = vectors.take(
            slots[start : start + WORDS_PER_STEP + 1], axis=0
        )
        chunk = chunk_with_next[:WORDS_PER_STEP]
        chunk_is_novel = is_novel[start : start + WORDS_PER_STEP]
        squares = chunk * chunk
        products = np.einsum("wd,wd->d", chunk_with_next[:-1], chunk_with_next[1:])
        sums += (
            chunk.sum(axis=0),
            squares.sum(axis=0),
            chunk_is_novel @ squares,
            products,
        )
    mean, mean_square, novel_mean_square, mean_adjacent_product = sums / len(slots)
    return np.array(
        [
            mean,
            np.sqrt(np.maximum(mean_square - mean**2, 0)),
            novel_mean_square,
            mean_adjacent_product,
        ]
    )


def _flag_repeats(slots: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    order = np.argsort(slots.astype(np.min_scalar_type(SLOTS)), kind="stable")
    prev_idx, curr_idx = order[:-1], order[1:]
    lookback = np.minimum(expand_counts(np.diff(bounds))[1], REPEAT_WORDS)
    is_repeat = np.zeros(len(slots), bool)
    is_repeat[curr_idx] = (slots[curr_idx] == slots[prev_idx]) & (
        curr_idx - prev_idx <= lookback[curr_idx]
    )
    return is_repeat


def _pack_sums(part: np.ndarray) -> bytes:
    """Serialize a part's sums using the narrowest signed integer type that fits."""
    return part.astype(np.min_scalar_type(-np.abs(part).max() - 1)).tobytes()


def _unpack_sums(part: bytes) -> np.ndarray:
    return np.frombuffer(part, f"i{len(part) // PART_SIZE}")


def _hash_words_to_slots(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = tokenize(*to_utf8_buffer(texts), BYTE_CLASSES)
    return (words.hashes() % SLOTS).view(np.int64), words.bounds


def _index_dimensions() -> np.ndarray:
    """Return the dimension assigned to each entry of `SIGNS` in every slot's index vector."""
    dims = mix64(np.arange(len(SIGNS) * SLOTS, dtype=np.uint64)) % DIMENSIONS
    return dims.astype(np.uint8).reshape(len(SIGNS), SLOTS)
