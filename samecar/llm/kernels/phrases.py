"""Extract phrases from texts and remove their duplicate occurrences using Aho-Corasick automata."""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa

from samecar.llm.kernels.arrays import split_by_size
from samecar.llm.kernels.text import slice_batches, tokenize

PHRASES = pa.schema(
    {
        "source": pa.int64(),
        "first": pa.int32(),
        "stop": pa.int32(),
        "phrase": pa.binary(),
    }
)
SPANS = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))
CLEANED = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.binary(),
        "n_words": pa.int64(),
        "n_removed": pa.int64(),
        "removed": SPANS,
    }
)
SHARD_TEXT_BYTES = 1 << 16
# An automaton needs about 80 bytes of memory per byte of phrase text.
AUTOMATON_BYTES = 1 << 20


def cut_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Extract a phrase from the `text` of each `source` for every word range [`first`, `stop`) in `passages`."""
    for batch in slice_batches(batches):
        phrases = []
        for source, text, passages in zip(
            batch["source"].to_pylist(),
            _texts_as_bytes(batch),
            batch["passages"].to_pylist(),
        ):
            words = text.split()
            phrases += (
                {
                    "source": source,
                    **p,
                    "phrase": _join_padded_words(words[p["first"] : p["stop"]]),
                }
                for p in passages
            )
        yield pa.RecordBatch.from_pylist(phrases, PHRASES)


def remove_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Match each shard of documents against all its `phrases` and remove occurrences after each phrase's origin."""
    for shard in slice_batches(batches, SHARD_TEXT_BYTES):
        keys, texts = shard["key"].to_pylist(), _texts_as_bytes(shard)
        padded_texts = [_join_padded_words(text.split()) for text in texts]
        space_offsets_by_doc = [
            np.flatnonzero(np.frombuffer(padded, np.uint8) == ord(" "))
            for padded in padded_texts
        ]
        coverage_deltas = [
            np.zeros(len(space_offsets), np.int64)
            for space_offsets in space_offsets_by_doc
        ]
        for automaton, origins in _build_automata(shard["phrases"].flatten()):
            for key, padded, space_offsets, deltas in zip(
                keys, padded_texts, space_offsets_by_doc, coverage_deltas
            ):
                matches = np.fromiter(
                    automaton.iter(padded.decode("latin-1")), (np.int64, 2)
                )
                source, source_start, source_end = origins[matches[:, 1]].T
                end = np.searchsorted(space_offsets, matches[:, 0])
                start = end - (source_end - source_start)
                is_duplicate = (key > source) | (
                    (key == source) & (start > source_start)
                )
                np.add.at(deltas, start[is_duplicate], 1)
                np.add.at(deltas, end[is_duplicate], -1)
        cleaned = [
            _remove_words(text, np.cumsum(deltas[:-1]) > 0)
            for text, deltas in zip(texts, coverage_deltas)
        ]
        yield pa.record_batch([shard["doc_id"], *map(list, zip(*cleaned))], CLEANED)


def _build_automata(
    phrases: pa.StructArray,
) -> Iterator[tuple[ahocorasick.Automaton, np.ndarray]]:
    """Yield size-bounded automata, each with its phrases' earliest (source, first, stop), indexed by match value."""
    origins = zip(
        *(phrases.field(name).to_pylist() for name in ("source", "first", "stop"))
    )
    latest_first = sorted(
        zip(origins, phrases.field("phrase").to_pylist()), reverse=True
    )
    unique_phrases = list({phrase: origin for origin, phrase in latest_first}.items())
    for start, end in split_by_size(
        np.array([len(phrase) for phrase, _ in unique_phrases]), AUTOMATON_BYTES
    ):
        automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for phrase_idx, (phrase, _) in enumerate(unique_phrases[start:end]):
            automaton.add_word(phrase.decode("latin-1"), phrase_idx)
        automaton.make_automaton()
        yield automaton, np.array(
            [origin for _, origin in unique_phrases[start:end]], np.int64
        )


def _remove_words(
    text: bytes, is_removed: np.ndarray
) -> tuple[bytes, int, int, list[tuple[int, int]]]:
    """Remove flagged words and their trailing whitespace. Return (text, word count, removed count, removed spans)."""
    if not is_removed.any():
        return text, len(is_removed), 0, []
    edges = np.flatnonzero(np.diff(is_removed, prepend=False, append=False))
    word_starts = np.append(tokenize(text, np.array([0, len(text)])).starts, len(text))
    offsets = [0, *word_starts[edges], len(text)]
    cleaned_text = b"".join(
        text[start:end] for start, end in zip(offsets[::2], offsets[1::2])
    )
    return (
        cleaned_text,
        len(is_removed),
        int(is_removed.sum()),
        list(zip(edges[::2].tolist(), edges[1::2].tolist())),
    )


def _join_padded_words(words: list[bytes]) -> bytes:
    """Join words with single spaces and pad both ends, so that phrases match only whole words."""
    return b" ".join([b"", *words, b""])


def _texts_as_bytes(batch: pa.RecordBatch) -> list[bytes]:
    return batch["text"].cast(pa.large_binary()).to_pylist()
