import random

import pytest

from samecar.llm import substring_dedup
from samecar.llm.kernels import phrases, windows
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    WORD_PATTERN,
    documents,
    to_sorted_tuples,
    add_conflicting_columns,
    words,
)


def brute_force_substring_dedup(rows, width):
    seen, results = set(), []
    for doc_id, text in sorted(rows, key=lambda row: row[0]):
        tokens, removed_indices = WORD_PATTERN.findall(text or ""), set()
        for start in range(len(tokens) - width + 1):
            window = tuple(tokens[start : start + width])
            if window in seen:
                removed_indices.update(range(start, start + width))
            seen.add(window)
        retained_tokens = [
            token for i, token in enumerate(tokens) if i not in removed_indices
        ]
        results.append(
            (
                doc_id,
                retained_tokens,
                len(tokens),
                len(removed_indices),
                sorted(removed_indices),
            )
        )
    return results


def run_substring_dedup(docs_df, *options):
    rows = substring_dedup.remove_duplicate_substrings(docs_df, *options).collect()
    removed_indices = (
        [i for span in row.removed for i in range(*span)] for row in rows
    )
    return sorted(
        (r.doc_id, WORD_PATTERN.findall(r.text), r.n_words, r.n_removed, indices)
        for r, indices in zip(rows, removed_indices)
    )


def make_overlapping_corpus(seed):
    """Generate documents from random words and overlapping slices of a few shared passages."""
    rng = random.Random(seed)
    passages = [words(90, seed + n) for n in range(4)]
    texts = []
    for _ in range(70):
        tokens = []
        for _ in range(rng.randrange(5)):
            start = rng.randrange(60)
            tokens += (
                words(rng.randrange(8), rng.random())
                + rng.choice(passages)[start : start + rng.randrange(15, 60)]
            )
        texts.append(
            "".join(token + rng.choice([" ", " ", "\n", " \t"]) for token in tokens)
        )
    texts += [
        "ha " * 300,
        "ha " * 20,
        "é ö " * 40,
        " ".join(words(30, "loop") * 9),
        *EDGE_CASE_TEXTS,
    ]
    return list(zip(rng.sample(range(-100, 10**12), len(texts)), texts))


def test_dedup_matches_brute_force(spark):
    rows = make_overlapping_corpus(seed=1)
    assert run_substring_dedup(
        add_conflicting_columns(documents(spark, rows))
    ) == brute_force_substring_dedup(rows, 20)


@pytest.mark.parametrize("width", [1, 5])
def test_dedup_matches_brute_force_with_many_slices_buckets_and_automata(
    spark, monkeypatch, settings, as_if_large, width
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    monkeypatch.setattr(windows, "SLICE_BYTES", 700)
    monkeypatch.setattr(windows, "SIGHTINGS_PER_MERGE", 40)
    monkeypatch.setattr(phrases, "SHARD_TEXT_BYTES", 300)
    monkeypatch.setattr(phrases, "AUTOMATON_BYTES", 200)
    rows = [(-n, " ".join(words(n % 50, n, vocabulary=4))) for n in range(120)]
    assert run_substring_dedup(
        documents(spark, rows), width, 1000
    ) == brute_force_substring_dedup(rows, width)


def test_preserves_remaining_whitespace_and_keeps_one_copy_of_duplicate_text(spark):
    rows = [
        (1, "a b c"),
        (1, "a b c"),
        (2, "x\n\na  b\tc y\nz"),
        (None, "b c a b c"),
        (3, "xa b cx"),
    ]
    result_df = substring_dedup.remove_duplicate_substrings(
        documents(spark, rows), 3
    ).select("doc_id", "text", "n_removed")
    expected = [
        (1, "a b c", 0),
        (1, "", 3),
        (2, "x\n\ny\nz", 3),
        (None, "b c ", 3),
        (3, "xa b cx", 0),
    ]
    assert to_sorted_tuples(result_df.collect()) == to_sorted_tuples(expected)


def test_detects_duplicates_at_end_of_long_text(spark):
    tokens = words(120_000, seed=3)
    rows = [
        (1, " ".join(tokens)),
        (2, " ".join(["new", *tokens[1000:]])),
        (3, " ".join(tokens[-20:])),
    ]
    result_df = substring_dedup.remove_duplicate_substrings(
        documents(spark, rows)
    ).select("doc_id", "n_removed")
    assert sorted(result_df.collect()) == [(1, 0), (2, 119_000), (3, 20)]


def test_empty_table(spark):
    assert (
        substring_dedup.remove_duplicate_substrings(documents(spark, [])).collect()
        == []
    )
