"""Detect and mask credentials using only built-in functions, without a shuffle.

Three regex patterns detect known secret formats: `assign` (a value assigned to a name such as "password"),
`access` (a cloud access key) and `hex`. Other secrets are detected by entropy. For each character class, every
long run of its characters is a candidate, which is reported as `entropy` if the Shannon entropy of any sliding
window reaches the class's threshold. Padding around a key therefore cannot hide it. An allow-list suppresses
false positives from the entropy check; it never suppresses a known format.
"""

from __future__ import annotations

import math
import re
import string
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from samecar.llm import corpus
from samecar.llm.spans import bind, mask_spans, find_regex_matches, make_struct


@dataclass(frozen=True)
class CharacterClass:
    """A key alphabet with its sliding `window` size and entropy threshold in `bits` per character."""

    alphabet: str
    window: int
    bits: float


KNOWN_FORMS = ("assign", "access", "hex")
KINDS = (*KNOWN_FORMS, "entropy")
ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
SHORTEST_ASSIGNED_VALUE = 12
ACCESS_KEY = "AKIA[A-Z0-9]{14,}"
HEX_STRING = "[0-9a-f]{16,}"

# Hexadecimal, base32 and both base64 variants. About 90% of random windows reach their threshold.
CHARACTER_CLASSES = (
    CharacterClass(string.hexdigits, window=20, bits=3.1),
    CharacterClass(string.ascii_uppercase + "234567", window=20, bits=3.55),
    CharacterClass(string.ascii_letters + string.digits + "+/_-", window=24, bits=4.05),
)
# Words, identifiers and paths; numbers; UUIDs; published checksums; sequential characters and placeholders.
ALLOW_LIST = (
    r"(?:[A-Z]?[a-z]{2,}+|[A-Z]{2,}+|[/_+-]++[0-9]*+)++",
    r"[0-9/_+-]+",
    r"(?i)[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}",
    r"sha(?:1|256|384|512)-.*",
    r"(?i).*(?:abcdefgh|12345678|example|placeholder).*",
)
MASK = "[SECRET]"
# Sums of count * log2(count) use fixed-point units of 1 / SCALE to avoid floating-point drift in long candidates.
SCALE = 1 << 32


def find_secrets(
    docs: DataFrame,
    allow_list: Sequence[str] = ALLOW_LIST,
    char_classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
) -> DataFrame:
    """Return `doc_id` and a `secrets` array for every row. The array is empty for clean, empty or null text.

    Each secret has a `kind`, a `start`, an `end` (code points, exclusive) and the `value_start` offset of the
    sensitive value. Secrets are sorted by start, then in `KINDS` order. Secrets of different kinds may
    overlap. An entropy candidate is ignored if it fully matches one of the Java regexes in `allow_list`.
    """
    return corpus.wrap_documents(docs).select(
        "doc_id", secret_spans(F.col("text"), allow_list, char_classes).alias("secrets")
    )


def mask_secrets(
    docs: DataFrame,
    mask: str = MASK,
    allow_list: Sequence[str] = ALLOW_LIST,
    char_classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    length_column: str | None = None,
) -> DataFrame:
    """Return `docs` with each secret value in `text` replaced by `mask`. Null text stays null.

    If `docs` has a character count column, pass its name as `length_column` to update it after masking.
    """
    secrets = secret_spans(F.col("text"), allow_list, char_classes)
    value_spans = F.transform(
        secrets,
        lambda secret: make_struct(start=secret["value_start"], end=secret["end"]),
    )
    masked_df = corpus.wrap_documents(docs).select(
        "row", mask_spans(F.col("row.text"), value_spans, mask).alias("text")
    )
    row = F.col("row").withField("text", F.col("text"))
    if length_column:
        length = F.when(F.col("text") != F.col("row.text"), F.length("text")).otherwise(
            F.col("row")[length_column]
        )
        row = row.withField(length_column, length)
    return masked_df.select(row.alias("row")).select("row.*")


def secret_spans(
    text: Column, allow_list: Sequence[str], char_classes: Sequence[CharacterClass]
) -> Column:
    """Return the secrets in non-null `text`, in the format described by `find_secrets`."""
    secrets = F.concat(
        _find_assignments(text),
        _matches_to_secrets("access", find_regex_matches(text, ACCESS_KEY)),
        _matches_to_secrets("hex", find_regex_matches(text, HEX_STRING)),
        *(
            _matches_to_secrets(
                "entropy", _find_high_entropy_strings(text, char_class, allow_list)
            )
            for char_class in char_classes
        ),
    )

    def deduplicate(sorted_secrets: Column) -> Column:
        distinct = F.filter(
            sorted_secrets,
            lambda secret, i: ~secret.eqNullSafe(F.get(sorted_secrets, i - 1)),
        )
        return F.transform(distinct, lambda secret: secret.dropFields("rank"))

    return bind(F.sort_array(secrets), deduplicate)


def peak_entropy(value: Column, char_class: CharacterClass) -> Column:
    """Return the maximum entropy, in bits per character, of any full window of a string in the class's alphabet.

    A window's entropy is log2(n) - sum(c * log2(c)) / n over its character counts c. Sliding the window by one
    character changes two counts, so the sum is updated incrementally.
    """
    terms = [
        round(SCALE * count * math.log2(count or 1))
        for count in range(char_class.window + 1)
    ]
    term_deltas = F.array(
        *(F.lit(after - before).cast("long") for before, after in pairwise(terms))
    )

    def slide_window(state: Column, step: Column) -> Column:
        counts = state["counts"]
        entering = step["entering"]
        leaving = step["leaving"]
        decrement = F.when(leaving >= 0, term_deltas[counts[leaving] - 1]).otherwise(0)
        total = (
            state["total"]
            - decrement
            + term_deltas[counts[entering] - (entering == leaving).cast("int")]
        )
        return make_struct(
            counts=F.transform(
                counts,
                lambda n, i: n
                + (i == entering).cast("int")
                - (i == leaving).cast("int"),
            ),
            total=total,
            least=F.when(step["full"], F.least(state["least"], total)),
        )

    def build_window_steps(symbols: Column) -> Column:
        return F.transform(
            symbols,
            lambda symbol, i: make_struct(
                entering=symbol,
                leaving=F.coalesce(F.get(symbols, i - char_class.window), F.lit(-1)),
                full=i + 1 >= char_class.window,
            ),
        )

    symbols = F.transform(
        F.split(value, ""),
        lambda character: F.position(character, F.lit(char_class.alphabet)) - 1,
    )
    initial_state = make_struct(
        counts=F.array_repeat(F.lit(0), len(char_class.alphabet)),
        total=F.lit(0).cast("long"),
        least=F.lit(None).cast("long"),
    )
    min_total = F.aggregate(
        bind(symbols, build_window_steps), initial_state, slide_window
    )["least"]
    return math.log2(char_class.window) - min_total / (SCALE * char_class.window)


def _find_high_entropy_strings(
    text: Column, char_class: CharacterClass, allow_list: Sequence[str]
) -> Column:
    char_pattern = f"[{re.escape(char_class.alphabet)}]"
    allow_pattern = "|".join(f"(?:{pattern})" for pattern in allow_list)

    def is_likely_secret(candidate: Column) -> Column:
        value = candidate["value"]
        return ~value.rlike(f"^(?:{allow_pattern})$") & (
            peak_entropy(value, char_class) >= char_class.bits
        )

    return F.filter(
        find_regex_matches(
            text, f"(?<!{char_pattern}){char_pattern}{{{char_class.window},}}"
        ),
        is_likely_secret,
    )


def _find_assignments(text: Column) -> Column:
    def parse_assignment(match: Column) -> Column:
        return _build_secret_struct(
            "assign",
            match,
            match["end"] - F.length(F.regexp_extract(match["value"], ASSIGNMENT, 2)),
        )

    secrets = F.transform(find_regex_matches(text, ASSIGNMENT), parse_assignment)
    return F.filter(
        secrets,
        lambda secret: secret["end"] - secret["value_start"] >= SHORTEST_ASSIGNED_VALUE,
    )


def _matches_to_secrets(kind: str, matches: Column) -> Column:
    return F.transform(
        matches, lambda match: _build_secret_struct(kind, match, match["start"])
    )


def _build_secret_struct(kind: str, match: Column, value_start: Column) -> Column:
    rank = F.lit(KINDS.index(kind))
    return make_struct(
        start=match["start"],
        rank=rank,
        end=match["end"],
        kind=F.lit(kind),
        value_start=value_start,
    )
