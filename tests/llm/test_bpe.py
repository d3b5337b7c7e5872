import random
from itertools import chain, pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from samecar.llm import bpe
from samecar.llm.kernels.automaton import TokenAutomaton
from samecar.llm.kernels.codec import encode_batches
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
    return read_tokenizer(WORD_TOKENIZER)


def apply_merges_in_order(word, merges):
    for left, right, merged in merges:
        i = 0
        while i < len(word) - 1:
            if word[i : i + 2] == (left, right):
                word = (*word[:i], merged, *word[i + 2 :])
            i += 1
    return word


@pytest.mark.parametrize("seed", range(25))
def test_automaton_matches_sequential_merges(seed):
    rng = random.Random(seed)
    merges = []
    vocab = [(0,), (1,)]
    while len(merges) < 12:
        left = rng.randrange(len(vocab))
        right = rng.randrange(len(vocab))
        if (
            vocab[left] + vocab[right] not in vocab
            and len(vocab[left] + vocab[right]) <= 5
        ):
            merges.append((left, right, len(vocab)))
            vocab.append(vocab[left] + vocab[right])
    automaton = TokenAutomaton([0, 1], merges)
    words = [word for length in range(1, 10) for word in product([0, 1], repeat=length)]
    ids, offsets = automaton.encode(
        np.array(list(chain(*words))), np.array(list(map(len, words)))
    )
    assert [tuple(ids[a:b]) for a, b in pairwise(offsets)] == [
        apply_merges_in_order(word, merges) for word in words
    ]
    pairs = list(product(set(ids.tolist()), repeat=2))
    expected_arcs = [
        apply_merges_in_order(vocab[a] + vocab[b], merges) == (a, b) for a, b in pairs
    ]
    assert automaton.has_arc(*np.array(pairs).T).tolist() == expected_arcs


def test_codec_matches_reference_tokenizer(definition):
    reference = Tokenizer.from_str(definition)
    codec = bpe.compile_tokenizer(definition)
    rng = random.Random(1)
    tokens = sorted(token.removesuffix("</w>") for token in reference.get_vocab())
    texts = (
        make_fuzz_texts(3000, rng)
        + ["".join(rng.choices(tokens, k=3)) for _ in range(20_000)]
        + [" ".join(tokens)]
    )
    texts += [
        "".join(chr(rng.randrange(0xD800)) for _ in range(30)) for _ in range(500)
    ]
    texts += ["a" * 300_001, "!" * 2000]
    expected = [
        encoding.ids
        for encoding in reference.encode_batch(texts, add_special_tokens=False)
    ]
    batches = pa.table({"doc_id": range(len(texts)), "text": texts}).to_batches(5000)
    encoded = pa.concat_arrays(
        [batch["ids"] for batch in encode_batches(batches, codec)]
    )
    assert encoded.to_pylist() == expected
    assert codec.decode(encoded).to_pylist() == reference.decode_batch(
        expected, skip_special_tokens=False
    )


def test_document_round_trip_matches_reference_tokenizer(spark, definition):
    reference = Tokenizer.from_str(definition)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (9, "twice"),
        (9, "twice"),
        (None, "no id"),
        (10, prose(150_000, "long")),
    ]
    token_ids = [
        reference.encode(text or "", add_special_tokens=False).ids for _, text in rows
    ]
    expected = [
        (row[0], ids, reference.decode(ids, skip_special_tokens=False))
        for row, ids in zip(rows, token_ids)
    ]
    docs = add_conflicting_columns(documents(spark, rows, partitions=8))
    assert to_sorted_tuples(
        bpe.round_trip(docs, definition).collect()
    ) == to_sorted_tuples(expected)
    decoded = bpe.decode_documents(bpe.encode_documents(docs, definition), definition)
    assert to_sorted_tuples(decoded.collect()) == to_sorted_tuples(
        row[::2] for row in expected
    )


def test_decode_skips_null_and_unknown_ids(spark, definition):
    encoded = spark.sql(
        "VALUES (1, NULL), (2, array(0, NULL, 999999, -4, 256)) AS t(doc_id, ids)"
    )
    assert sorted(bpe.decode_documents(encoded, definition).collect()) == [
        (1, ""),
        (2, "! !</w>"),
    ]


def test_handles_empty_input_and_rejects_unsupported_tokenizer(spark, definition):
    assert bpe.round_trip(documents(spark, []), definition).collect() == []
    assert bpe.round_trip(documents(spark, [(1, None)]), definition).collect() == [
        (1, [], "")
    ]
    with pytest.raises(ValueError):
        bpe.compile_tokenizer(read_tokenizer(BYTE_TOKENIZER))
