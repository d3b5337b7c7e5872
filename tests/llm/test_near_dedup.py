import random
import string
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from samecar.llm import near_dedup
from samecar.llm.kernels.minhash import CirculantMinHash, SetIndex
from samecar.llm.near_dedup import SimilarityConfig
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    WORD_PATTERN,
    documents,
    preserves_conflicting_columns,
    to_sorted_tuples,
    add_conflicting_columns,
    words,
)

ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def brute_force_near_dedup(rows, width):
    shingles = {}
    for doc_id, text in rows:
        tokens = WORD_PATTERN.findall((text or "").translate(ASCII_LOWER))
        shingles[doc_id] = {
            tuple(tokens[i : i + width])
            for i in range(max(len(tokens) - width + 1, bool(tokens)))
        }
    component_ids = {doc_id: doc_id for doc_id in shingles}
    for a, b in combinations(shingles, 2):
        if shingles[a] and 100 * len(shingles[a] & shingles[b]) >= 80 * len(
            shingles[a] | shingles[b]
        ):
            low, high = sorted([component_ids[a], component_ids[b]])
            component_ids = {
                doc_id: low if label == high else label
                for doc_id, label in component_ids.items()
            }
    return sorted(
        (doc_id, len(shingles[doc_id]), label, label == doc_id)
        for doc_id, label in component_ids.items()
    )


def make_edge_case_corpus():
    """Return edited copies near the similarity threshold, a chain of overlapping texts, and texts sharing a passage."""
    rng, texts = random.Random(5), []
    for group in range(4):
        original = words(100, group)
        for _ in range(25):
            variant = list(original)
            for i in rng.sample(range(0, 100, 9), rng.randrange(4)):
                variant[i] = "edited"
            texts.append(variant)
    chain = words(400, "chain")
    passage = words(60, "passage")
    texts += [chain[start : start + 100] for start in range(0, 300, 9)]
    texts += [passage + words(rng.randrange(2, 40), f"own {n}") for n in range(70)]
    texts += [
        ["two", "words"],
        ["TWO", "Words"],
        ["two"],
        ["É"],
        ["é"],
        passage[:7],
        passage[:8],
        passage[:6],
    ]
    texts = [" ".join(text) for text in texts] + EDGE_CASE_TEXTS * 2
    return list(zip(rng.sample(range(-100, 10**12), len(texts)), texts))


@pytest.mark.parametrize(
    "similarity",
    [SimilarityConfig(), SimilarityConfig(shingle_words=4, tile_shingles=600)],
)
def test_components_match_brute_force(spark, as_if_large, similarity):
    rows = make_edge_case_corpus()
    result = near_dedup.find_near_duplicates(documents(spark, rows), similarity)
    assert sorted(result.collect()) == brute_force_near_dedup(
        rows, similarity.shingle_words
    )


def test_large_buckets_are_resolved_without_pairwise_comparison(spark, monkeypatch):
    original = words(200, "original")
    passage = words(60, "passage")
    texts = [[*original, f"copy{n}"] for n in range(300)]
    texts += [passage + [f"own{n}x{i}" for i in range(10 + n % 20)] for n in range(600)]
    captured_cells = []
    original_leaders = near_dedup._leaders
    monkeypatch.setattr(
        near_dedup,
        "_leaders",
        lambda cells, *args: captured_cells.append(cells)
        or original_leaders(cells, *args),
    )
    docs = documents(spark, enumerate(map(" ".join, texts)))
    result = near_dedup.find_near_duplicates(docs, SimilarityConfig(tile_shingles=4000))
    assert [row.component_id for row in sorted(result.collect())] == [0] * 300 + list(
        range(300, 900)
    )
    assert [cells.count() for cells in captured_cells[1:]] == [0]


def test_large_bucket_near_threshold_misses_no_duplicates(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "FOLLOWERS_PER_TILE", 8)
    rng = random.Random(9)
    original = words(100, "original")
    rows = []
    for doc_id in range(400):
        edits = {
            i: rng.choice(["this", "that", "other"])
            for i in rng.sample(range(5, 95, 6), rng.randrange(3, 6))
        }
        rows.append(
            (doc_id, " ".join(edits.get(i, word) for i, word in enumerate(original)))
        )
    expected = brute_force_near_dedup(rows, 5)
    assert 50 < sum(is_canonical for *_, is_canonical in expected) < 350
    assert (
        sorted(near_dedup.find_near_duplicates(documents(spark, rows)).collect())
        == expected
    )


@settings(deadline=None)
@given(st.lists(st.sets(st.integers(0, 12), min_size=1), min_size=1, max_size=9))
def test_set_index_intersection_sizes_are_exact(sets):
    index = SetIndex([np.array(sorted(values), np.uint64) for values in sets])
    for i, probe in enumerate(sets):
        assert index.intersection_sizes(i).tolist() == [
            len(probe & other) for other in sets
        ]


def test_keeps_one_row_per_duplicate_group(spark):
    long_text = " ".join(words(100_000, seed=1))
    rows = [
        (5, long_text),
        (4, long_text + " end"),
        (7, "a b"),
        (7, "a b"),
        (None, "A B"),
        (None, "c"),
        (8, None),
        (9, None),
    ]
    deduplicated = near_dedup.drop_near_duplicates(
        add_conflicting_columns(documents(spark, rows))
    )
    expected = [(4, long_text + " end"), (7, "a b"), (None, "c"), (8, None), (9, None)]
    assert to_sorted_tuples(
        row[:2] for row in deduplicated.collect()
    ) == to_sorted_tuples(expected)
    assert preserves_conflicting_columns(deduplicated)


def test_empty_table(spark):
    assert near_dedup.find_near_duplicates(documents(spark, [])).collect() == []


def test_signature_is_the_minimum_under_each_circular_shift():
    hasher = CirculantMinHash(coordinates=50, seed=1, universe=4096)
    shingles = np.random.default_rng(2).integers(2**63, size=1500).astype(np.uint64)
    indices = hasher.scatter[shingles % 4096]
    assert hasher.signature(shingles).tolist() == [
        np.roll(hasher.ranks, -k)[indices].min() for k in range(50)
    ]


def test_band_collision_rate_matches_independent_hashes():
    hasher = CirculantMinHash(coordinates=200, seed=1)
    rng = np.random.default_rng(3)
    unions = rng.integers(2**63, size=(400, 100)).astype(np.uint64)
    collisions = np.array(
        [
            hasher.signature(union[:90]) == hasher.signature(union[10:])
            for union in unions
        ]
    )
    assert collisions.mean() == pytest.approx(0.8, abs=0.01)
    assert collisions.reshape(-1, 5).all(axis=1).mean() == pytest.approx(
        0.8**5, abs=0.015
    )
