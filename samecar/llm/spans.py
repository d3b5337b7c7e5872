"""Native Spark expressions for text spans. Offsets are zero-based code points, and end offsets are exclusive."""

from __future__ import annotations

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

UTF32_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `func`. Spark would otherwise recompute it for each array element."""
    return F.transform(F.array(value), func)[0]


def make_struct(**fields: Column) -> Column:
    """Return a struct of the named columns."""
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return the running sums or maxima of an array of non-negative numbers in O(n log n) time."""

    def scan_step(totals: Column, step: Column) -> Column:
        stride = F.pow(2, step).cast("int")
        return F.transform(
            totals,
            lambda total, i: combine(
                total, F.coalesce(F.get(totals, i - stride), F.lit(0))
            ),
        )

    def scan(array: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.floor(F.log2(F.size(array) + 1))), array, scan_step
        )

    return bind(values.cast("array<int>"), scan)


def find_regex_matches(text: Column, pattern: str) -> Column:
    """Return `start`, `end` and `value` of the leftmost non-overlapping matches. Empty matches are not supported."""

    def add_offsets(values: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(values))
        ends = prefix_scan(
            F.zip_with(
                gaps, values, lambda gap, value: F.length(gap) + F.length(value)
            ),
            operator.add,
        )
        matches = F.zip_with(
            values,
            ends,
            lambda value, end: make_struct(
                start=end - F.length(value), end=end, value=value
            ),
        )
        return F.when(F.size(values) > 0, matches).otherwise(F.array())

    return bind(F.regexp_extract_all(text, F.lit(pattern), 0), add_offsets)


def mask_spans(text: Column, spans: Column, mask: str) -> Column:
    """Replace the `spans` (`start`, `end`) of `text` with `mask`. Overlapping spans are merged into one mask."""

    def apply_mask(sorted_spans: Column, utf32_bytes: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            segment_bytes = F.substring(utf32_bytes, 4 * start + 1, 4 * (end - start))
            return F.decode(
                F.concat(F.lit(UTF32_BYTE_ORDER_MARK), segment_bytes), "UTF-32"
            )

        gap_starts = F.array_prepend(prefix_scan(sorted_spans["end"], F.greatest), 0)
        gap_ends = F.array_append(sorted_spans["start"], F.length(text))
        unmasked_segments = F.zip_with(
            gap_starts,
            gap_ends,
            lambda start, end: F.when(start <= end, slice_text(start, end)),
        )
        return F.array_join(unmasked_segments, mask)

    def mask_if_needed(sorted_spans: Column) -> Column:
        # UTF-32 is fixed-width (four bytes per code point), so slicing by offset does not scan the text.
        masked_text = bind(
            F.encode(F.make_valid_utf8(text), "UTF-32"),
            lambda utf32_bytes: apply_mask(sorted_spans, utf32_bytes),
        )
        return F.when(F.size(sorted_spans) > 0, masked_text).otherwise(text)

    return bind(F.sort_array(spans), mask_if_needed)
