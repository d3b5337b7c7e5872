import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from samecar.llm import packing
from samecar.llm.kernels import word_cache
from samecar.llm.kernels.pieces import WordwiseTokenizer, split_binary_pieces
from samecar.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from samecar.llm.tokenizer_files import read_tokenizer
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    make_fuzz_texts,
    prose,
    to_sorted_tuples,
    add_conflicting_columns,
)


@pytest.fixture(scope="module")
def definition():
    return read_tokenizer(BYTE_TOKENIZER)


def encode_with_reference_tokenizer(definition, texts):
    encodings = Tokenizer.from_str(definition).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


@pytest.mark.parametrize("cached_bytes", [word_cache.MOST_CACHED_BYTES, 20_000])
def test_wordwise_encoding_matches_reference_tokenizer(
    definition, monkeypatch, cached_bytes
):
    monkeypatch.setattr(word_cache, "MOST_CACHED_BYTES", cached_bytes)
    tokenizer = WordwiseTokenizer(definition)
    rng = random.Random(1)
    for texts in (
        [""],
        *(make_fuzz_texts(100, rng) for _ in range(30)),
        ["", " ", ""],
        [" a"],
    ):
        assert tokenizer.encode(
            pa.array(texts)
        ).to_pylist() == encode_with_reference_tokenizer(definition, texts)


def test_splits_lengths_into_powers_of_two():
    doc_indices, lengths = split_binary_pieces(np.array([1, 8, 13, 35]), longest=8)
    assert list(zip(doc_indices, lengths)) == [
        (0, 1),
        (1, 8),
        (2, 8),
        (2, 4),
        (2, 1),
        *[(3, 8)] * 4,
        (3, 2),
        (3, 1),
    ]


def test_packed_sequences_reconstruct_every_document(spark, definition):
    texts = [
        *EDGE_CASE_TEXTS,
        *(prose(37 * n, n) for n in range(30)),
        prose(150_000, "long"),
    ]
    docs = add_conflicting_columns(documents(spark, enumerate(texts)))
    sequences = sorted(packing.pack_documents(docs, definition, end_id=0).collect())
    assert [row.sequence_id for row in sequences] == list(range(len(sequences)))
    lengths = [row.length for row in sequences]
    assert lengths == sorted(lengths) and set(lengths) == {2**n for n in range(11)}
    reconstructed = defaultdict(list)
    for row in sorted(sequences, key=lambda row: row.start):
        assert row.start == len(reconstructed[row.doc_id])
        assert (4 * row.length, row.ids_crc32) == (len(row.ids), zlib.crc32(row.ids))
        reconstructed[row.doc_id] += np.frombuffer(row.ids, "<u4").tolist()
    assert reconstructed == {
        doc_id: [*ids, 0]
        for doc_id, ids in enumerate(encode_with_reference_tokenizer(definition, texts))
    }
    assert all(row.doc_tokens == len(reconstructed[row.doc_id]) for row in sequences)


def test_packing_duplicate_and_null_ids_is_independent_of_partitioning(
    spark, definition, tmp_path
):
    rows = [(1, "a b"), (1, "a b"), (None, None), (2, "c")]
    first, second = (
        packing.pack_documents(documents(spark, rows, n), definition, 0, longest=2)
        for n in (1, 4)
    )
    assert to_sorted_tuples(first.collect()) == to_sorted_tuples(second.collect())
    packing.write_buckets(first, str(tmp_path / "buckets"))
    written = spark.read.parquet(str(tmp_path / "buckets")).select(
        "doc_id", "start", "length"
    )
    assert to_sorted_tuples(written.collect()) == to_sorted_tuples(
        [(1, 0, 2), (1, 2, 1)] * 2 + [(None, 0, 1), (2, 0, 2)]
    )


def test_handles_empty_input_and_rejects_invalid_arguments(spark, definition):
    docs = documents(spark, [])
    assert packing.pack_documents(docs, definition, 0).collect() == []
    with pytest.raises(ValueError, match="power of two"):
        packing.pack_documents(docs, definition, 0, longest=1000)
    with pytest.raises(ValueError, match="byte-level"):
        packing.pack_documents(docs, read_tokenizer(WORD_TOKENIZER), 0)
