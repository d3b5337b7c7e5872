import hashlib
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from samecar.llm import exact_dedup
from samecar.llm.kernels import heavy_hitters
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    preserves_conflicting_columns,
    to_sorted_tuples,
    add_conflicting_columns,
)

TEXTS = (
    ["hot"] * 40
    + ["warm"] * 25
    + [f"pair {i // 2}" for i in range(20)]
    + ["Hot", "hot ", *["y" * 500_000] * 2]
)
ROWS = [
    *enumerate(TEXTS + EDGE_CASE_TEXTS),
    (39, "hot"),
    (66, "pair 0"),
    (None, "hot"),
    (None, "no id"),
    (None, "no id"),
]


def expected_duplicate_groups(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[text or ""].append(doc_id)
    return {
        text: (max(set(ids) - {None}, default=None), len(ids))
        for text, ids in groups.items()
    }


@pytest.mark.parametrize("counters", [1, 4, 1000])
def test_duplicates_match_reference_grouping(spark, counters):
    groups = expected_duplicate_groups(ROWS)
    expected = [
        (
            doc_id,
            *groups[text or ""],
            doc_id == groups[text or ""][0],
            hashlib.sha256((text or "").encode()).digest(),
        )
        for doc_id, text in ROWS
    ]
    assert to_sorted_tuples(
        exact_dedup.find_exact_duplicates(documents(spark, ROWS), counters).collect()
    ) == to_sorted_tuples(expected)


@pytest.mark.parametrize("counters", [1, 4])
def test_keeps_one_row_per_distinct_text(spark, counters):
    deduplicated = exact_dedup.drop_exact_duplicates(
        add_conflicting_columns(documents(spark, ROWS)), counters
    )
    expected = [
        (canonical_id, text)
        for text, (canonical_id, _) in expected_duplicate_groups(ROWS).items()
    ]
    assert to_sorted_tuples(
        (row.doc_id, row.text or "") for row in deduplicated.collect()
    ) == to_sorted_tuples(expected)
    assert preserves_conflicting_columns(deduplicated)


def test_frequent_texts_have_exact_counts(spark):
    digests = documents(spark, ROWS).selectExpr(
        "doc_id", "binary(coalesce(text, '')) AS digest"
    )
    frequent_texts = exact_dedup.find_frequent_texts(digests, len(ROWS), counters=4)
    assert to_sorted_tuples(frequent_texts.collect()) == [
        (b"hot", 39, 42),
        (b"warm", 64, 25),
    ]


@hypothesis_settings(deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(b"aaaabbcdefg"), max_size=30), max_size=6),
    st.integers(1, 5),
)
def test_summary_satisfies_misra_gries_error_bound(chunks, counters):
    batches = [
        pa.record_batch(
            {"digest": pa.array([bytes([byte]) for byte in chunk], pa.binary())}
        )
        for chunk in chunks
    ]
    (summary,) = heavy_hitters.summarize(iter(batches), counters)
    estimates = dict(zip(*summary.to_pydict().values()))
    counts = Counter(bytes([byte]) for chunk in chunks for byte in chunk)
    assert len(estimates) <= counters
    assert all(
        0 <= n - estimates.get(digest, 0) <= counts.total() / (counters + 1)
        for digest, n in counts.items()
    )


def test_empty_table(spark):
    assert exact_dedup.find_exact_duplicates(documents(spark, [])).collect() == []
    assert exact_dedup.drop_exact_duplicates(documents(spark, [])).collect() == []
