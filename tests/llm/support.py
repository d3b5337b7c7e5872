"""Helpers for building small synthetic test corpora."""

import random
import re

import pyarrow as pa

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
# Names that the operators use for their internal columns.
CONFLICTING_COLUMN_NAMES = (
    "key",
    "row",
    "digest",
    "slice",
    "position",
    "place",
    "score",
    "label",
    "start",
    "length",
    "a.b",
)
# Synthetic edge cases: empty and blank strings, unusual whitespace, combining marks and control characters.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n ",
    "x",
    "Café cafe\u0301 İstanbul ΑΣ straße \u212a",
    "\U0001f600 中文\u3000文 \u00a0 a\u2028b \u0085c \x1c\x00\ufeff",
    "it's  they'll   1234\n\n  end \r\n",
]


def documents(spark, rows, partitions=3):
    """Create a DataFrame from (doc_id, text) pairs."""
    rows = list(rows)
    columns = [
        pa.array([row[0] for row in rows], pa.int64()),
        pa.array([row[1] for row in rows], pa.string()),
    ]
    return spark.createDataFrame(pa.table(columns, ["doc_id", "text"])).repartition(
        partitions
    )


def add_conflicting_columns(docs):
    """Add columns whose names conflict with the operators' internal columns, each with its name as its value."""
    return docs.selectExpr(
        "*", *(f"'{name}' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES)
    )


def preserves_conflicting_columns(df):
    """Return whether `df` is non-empty and the columns from `add_conflicting_columns` are unchanged."""
    rows = df.collect()
    return bool(rows) and all(
        row[name] == name for row in rows for name in CONFLICTING_COLUMN_NAMES
    )


def words(count, seed, vocabulary=5000):
    """Return `count` random synthetic words."""
    rng = random.Random(seed)
    syllables = ["ba", "ce", "di", "fo", "gu", "ha", "ke", "li", "mo", "nu"]
    return [
        "".join(syllables[int(digit)] for digit in str(rng.randrange(vocabulary)))
        for _ in range(count)
    ]


def prose(count, seed, vocabulary=5000):
    """Return `count` synthetic words formatted as sentences."""
    sampled_words = words(count, seed, vocabulary)
    return " ".join(
        " ".join(sampled_words[i : i + 9]).capitalize() + "."
        for i in range(0, count, 9)
    )


def make_fuzz_texts(count, rng):
    """Return random strings built from fragments that tokenizers treat specially."""
    fragments = [
        *"".join(EDGE_CASE_TEXTS[1:]),
        *" " * 20,
        "'s",
        "'LL",
        "the",
        "Word",
        "<",
        "<|endoftext|>",
        "<|startoftext|>",
    ]
    fragments += [*".,'|>", ".\n", "!\n"]
    return ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(count)]


def to_sorted_tuples(rows):
    """Return rows as tuples, sorted with a null-safe key."""
    return sorted(map(tuple, rows), key=repr)


def get_physical_plan(df):
    """Return the physical plan as text."""
    return df._jdf.queryExecution().executedPlan().toString()


def make_labels_df(spark, rows):
    """Create a DataFrame from (doc_id, label) pairs."""
    schema = pa.schema({"doc_id": pa.int64(), "label": pa.int32()})
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def junk(count, seed):
    """Return synthetic low-quality text made of repeated, uppercase or pipe-separated words."""
    sampled_words = words(count, seed)
    repetitive_text = " ".join(word for word in sampled_words[::8] for _ in range(8))
    return random.Random(seed).choice(
        [repetitive_text, "!! ".join(sampled_words).upper(), " | ".join(sampled_words)]
    )
