"""All credentials in this file are fake test values and grant no access."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from samecar.llm import secret_scan
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    preserves_conflicting_columns,
    get_physical_plan,
    prose,
    to_sorted_tuples,
    add_conflicting_columns,
)

RANDOM_KEY = "q8Zr3LmX0vTb7KpW2yHn5GdJ9sFc"
FRAGMENTS = [
    *(
        "token",
        "PassWord",
        "api_key",
        "APIKEY",
        "secret",
        "passwd",
        "to\u212aen",
        "=",
        ":",
        " ",
        "  ",
        '"',
        "'",
        "\n",
    ),
    *(
        "AKIA",
        "Q7ZP2M4XK9W3TB",
        "9f3a7c1e",
        "0b5d2e8f4",
        "value.of-12+",
        "é",
        "\U0001f600",
        RANDOM_KEY,
    ),
]


def max_window_entropy(value, width):
    window_counts = (
        Counter(value[start : start + width]).values()
        for start in range(len(value) - width + 1)
    )
    return max(
        -sum(n / width * math.log2(n / width) for n in counts)
        for counts in window_counts
    )


def reference_scan(text):
    findings = {
        (m.start(), 0, m.end())
        for m in re.finditer(secret_scan.ASSIGNMENT, text, re.ASCII)
        if len(m[2]) >= 12
    }
    findings |= {
        (m.start(), 1, m.end())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 18
    }
    findings |= {
        (m.start(), 2, m.end())
        for m in re.finditer("[0-9a-f]+", text)
        if len(m[0]) >= 16
    }
    for char_class in secret_scan.CHARACTER_CLASSES:
        for m in re.finditer(
            f"[{re.escape(char_class.alphabet)}]{{{char_class.window},}}", text
        ):
            is_allowed = any(
                re.fullmatch(pattern, m[0]) for pattern in secret_scan.ALLOW_LIST
            )
            if (
                not is_allowed
                and max_window_entropy(m[0], char_class.window) >= char_class.bits
            ):
                findings.add((m.start(), 3, m.end()))
    return [
        (secret_scan.KINDS[kind], start, end) for start, kind, end in sorted(findings)
    ]


def run_secret_scan(spark, texts, **options):
    rows = sorted(
        secret_scan.find_secrets(
            documents(spark, enumerate(texts)), **options
        ).collect()
    )
    return [
        [(secret.kind, secret.start, secret.end) for secret in row.secrets]
        for row in rows
    ]


def test_spans_match_reference_scan(spark):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randrange(60))) for _ in range(400)
    ] + EDGE_CASE_TEXTS
    expected = [reference_scan(text or "") for text in texts]
    assert {kind for spans in expected for kind, _, _ in spans} == set(
        secret_scan.KINDS
    )
    assert run_secret_scan(spark, texts) == expected


def test_known_patterns_at_length_boundaries(spark):
    texts = [
        "\U0001f600 Token: 'wordwordword'",
        "token=wordwordwor",
        "token=secret = wordwordword",
    ]
    texts += ["AKIA" + "Z" * 14, "AKIA" + "Z" * 13, "x" + "a" * 16, "a" * 15]
    expected = [
        [("assign", 2, 22)],
        [],
        [],
        [("access", 0, 18)],
        [],
        [("hex", 1, 17)],
        [],
    ]
    assert run_secret_scan(spark, texts) == expected


@pytest.mark.parametrize("characters", secret_scan.CHARACTER_CLASSES)
def test_incremental_entropy_matches_brute_force(spark, characters):
    rng = random.Random(2)
    values = [
        "".join(rng.choices(characters.alphabet[: 1 + i], k=characters.window + 3 * i))
        for i in range(40)
    ]
    peaks_df = documents(spark, enumerate(values)).select(
        "doc_id", secret_scan.peak_entropy(F.col("text"), characters)
    )
    expected = [max_window_entropy(value, characters.window) for value in values]
    assert [peak for _, peak in sorted(peaks_df.collect())] == pytest.approx(
        expected, abs=1e-8
    )


def test_detects_padded_key_and_ignores_benign_strings(spark):
    benign_texts = [
        "QuickBrownFoxJumpsOverLazyDog",
        "3f2b8c1e-9a47-4d06-b5e3-7c10a9d284f6",
        prose(300, seed=1),
    ]
    assert run_secret_scan(
        spark, ["A" * 300 + RANDOM_KEY + "z" * 300, *benign_texts]
    ) == [[("entropy", 0, 628)], [], [], []]


def test_allow_list_suppresses_entropy_findings_only(spark):
    texts = [
        f"see {RANDOM_KEY}",
        f"token={RANDOM_KEY}",
        "QuickBrownFoxJumpsOverLazyDog",
    ]
    assert run_secret_scan(spark, texts, allow_list=["q8Z.*"]) == [
        [],
        [("assign", 0, 34)],
        [("entropy", 0, 29)],
    ]


def test_masking_merges_overlapping_spans_and_preserves_other_data(spark):
    raw_text = f'\ufeff\U0001f600 token = "9f3a7c1e0b5d2e8f4c6a"\ufeff and {RANDOM_KEY}'
    rows = [
        (1, raw_text),
        (1, raw_text),
        (None, RANDOM_KEY),
        *enumerate(EDGE_CASE_TEXTS),
    ]
    masked_df = secret_scan.mask_secrets(
        add_conflicting_columns(documents(spark, rows))
    )
    masked_text = '\ufeff\U0001f600 token = "[SECRET]"\ufeff and [SECRET]'
    expected = [
        (1, masked_text),
        (1, masked_text),
        (None, "[SECRET]"),
        *enumerate(EDGE_CASE_TEXTS),
    ]
    assert to_sorted_tuples(row[:2] for row in masked_df.collect()) == to_sorted_tuples(
        expected
    )
    assert preserves_conflicting_columns(masked_df)


def test_handles_long_text_with_many_secrets(spark):
    docs_df = documents(spark, [(1, "é 9f3a7c1e0b5d2e8f " * 20_000 + "ab/" * 100_000)])
    (secrets,) = [row.secrets for row in secret_scan.find_secrets(docs_df).collect()]
    assert [secret.start for secret in secrets] == list(range(2, 19 * 20_000, 19))
    assert (
        secret_scan.mask_secrets(docs_df).first().text
        == "é [SECRET] " * 20_000 + "ab/" * 100_000
    )


def test_scan_plan_has_no_python_udf_or_shuffle(spark):
    docs_df = spark.range(0).selectExpr("id AS doc_id", "string(id) AS text")
    for result_df in (
        secret_scan.find_secrets(docs_df),
        secret_scan.mask_secrets(docs_df),
    ):
        assert not re.search("Python|Arrow|Exchange", get_physical_plan(result_df))
        assert result_df.collect() == []
