"""Sentence segmentation, word feature extraction and toxicity cue lookup."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from samecar.llm.kernels.arrays import expand_counts, mix64, run_starts, sorted_unique
from samecar.llm.kernels.text import (
    sliding_uint64,
    slice_batches,
    span_hashes,
    tokenize,
    to_utf8_buffer,
)

FEATURE_COUNT_SCHEMA = pa.schema(
    dict.fromkeys(["feature", "toxic", "clean", "before", "after"], pa.int64())
)

WORD, STOP = 1, 2
BYTE_CLASSES = bytes(
    STOP if byte in b".!?\n" else WORD * (byte >= 0x80 or chr(byte).isalnum())
    for byte in range(256)
)
# A word's features are the full word and its prefixes of these byte lengths, so inflected forms share evidence.
STEM_BYTES = (4, 5, 6, 7)
FILTER_SLOTS = 1 << 20


class Cues:
    """Lookup table of features that indicate toxicity, strongest first by id. A word maps to its strongest cue."""

    def __init__(self, features: np.ndarray):
        self.count = len(features)
        self.numbers = np.argsort(features)
        self.ordered = features[self.numbers]
        self.may_be_cue = np.zeros(FILTER_SLOTS, bool)
        self.may_be_cue[features & (FILTER_SLOTS - 1)] = True

    def lookup(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the `features` that match a cue, and the corresponding cue ids."""
        candidate_idx = np.flatnonzero(self.may_be_cue[features & (FILTER_SLOTS - 1)])
        sorted_idx = np.minimum(
            np.searchsorted(self.ordered, features[candidate_idx]), self.count - 1
        )
        is_cue = self.ordered[sorted_idx] == features[candidate_idx]
        return candidate_idx[is_cue], self.numbers[sorted_idx[is_cue]]


class Sentences:
    """Sentences in a batch of texts, split on `.`, `!`, `?` or newline and numbered consecutively across texts."""

    def __init__(self, texts: pa.Array):
        data, self.offsets = to_utf8_buffer(texts)
        self.data = data.lower()
        tokens = tokenize(self.data, self.offsets, BYTE_CLASSES)
        is_word = (
            np.frombuffer(BYTE_CLASSES, np.uint8)[
                np.frombuffer(self.data, np.uint8)[tokens.starts]
            ]
            == WORD
        )
        doc_idx = expand_counts(tokens.counts())[0]
        sentence_starts = run_starts((np.cumsum(~is_word) + doc_idx)[is_word])
        self.starts = tokens.starts[is_word]
        self.ends = tokens.ends[is_word]
        self.bounds = np.append(sentence_starts, len(self.starts))
        self.doc = doc_idx[is_word][sentence_starts]
        self.sentence_of_word = expand_counts(np.diff(self.bounds))[0]

    def features(self) -> Iterator[np.ndarray]:
        """Yield the full-word hashes, then the prefix hashes for each length in `STEM_BYTES`."""
        yield span_hashes(self.data, self.starts, self.ends).view(np.int64)
        unused_bits = (8 * np.maximum(8 - (self.ends - self.starts), 0)).view(np.uint64)
        prefixes = sliding_uint64(self.data)[self.starts] << unused_bits >> unused_bits
        for length in STEM_BYTES:
            yield mix64((prefixes << 8 * (8 - length)) + length).view(np.int64)

    def cue_pairs(self, cues: Cues) -> tuple[np.ndarray, np.ndarray]:
        """Return (sentence ids, cue ids) in sentence order, with one entry per distinct matching word in a sentence."""
        features = list(self.features())
        strongest_cue = np.full(len(self.starts), cues.count)
        for word_idx, cue_ids in map(cues.lookup, features):
            strongest_cue[word_idx] = np.minimum(strongest_cue[word_idx], cue_ids)
        word_idx = np.flatnonzero(strongest_cue < cues.count)
        word_idx = word_idx[
            np.unique(
                [self.sentence_of_word[word_idx], features[0][word_idx]],
                axis=1,
                return_index=True,
            )[1]
        ]
        return self.sentence_of_word[word_idx], strongest_cue[word_idx]

    def spans(self, sentence_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of the given sentences within their texts, in code points."""
        continuation_offsets = np.flatnonzero(
            np.frombuffer(self.data, np.uint8) >> 6 == 0b10
        )
        first_word = self.bounds[sentence_ids]
        last_word = self.bounds[sentence_ids + 1] - 1
        byte_offsets = np.array(
            [
                self.offsets[self.doc[sentence_ids]],
                self.starts[first_word],
                self.ends[last_word],
            ]
        )
        doc_start, start, end = byte_offsets - np.searchsorted(
            continuation_offsets, byte_offsets
        )
        return start - doc_start, end - doc_start


def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the `toxic` and `clean` examples that contain each feature, per batch slice.

    `before` and `after` are bitsets of the feature's neighbouring words in toxic examples, each hashed to one bit.
    """
    for batch in slice_batches(batches):
        sentences = Sentences(batch["text"])
        features = list(sentences.features())
        doc_idx = sentences.doc[sentences.sentence_of_word]
        is_toxic = batch["label"].to_numpy() == 1
        word_bits = 1 << (features[0] & 63)
        left_idx = np.flatnonzero(is_toxic[doc_idx[1:]] & (doc_idx[1:] == doc_idx[:-1]))
        for hashes in features:
            unique_hashes, feature_idx = np.unique(hashes, return_inverse=True)
            pair_features, pair_docs = np.divmod(
                sorted_unique(feature_idx * batch.num_rows + doc_idx), batch.num_rows
            )
            counts = [
                np.bincount(
                    pair_features[is_toxic[pair_docs] == label],
                    minlength=len(unique_hashes),
                )
                for label in (True, False)
            ]
            before, after = np.zeros((2, len(unique_hashes)), np.int64)
            np.bitwise_or.at(before, feature_idx[left_idx + 1], word_bits[left_idx])
            np.bitwise_or.at(after, feature_idx[left_idx], word_bits[left_idx + 1])
            yield pa.record_batch(
                [unique_hashes, *counts, before, after], FEATURE_COUNT_SCHEMA
            )
