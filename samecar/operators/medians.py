"""Exact medians for skewed data, where `percentile` would send all of a hot key's values to one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from samecar.runtime import broadcast_if_small, materialize_counted

# A key with more values than this is a hot key. Any other key's values fit in an array of at most 2 MB.
MOST_VALUES_IN_ONE_SORT = 250_000
# The median of a hot key is first narrowed down to a histogram bucket (`band`) of width 2 ** BAND_BITS.
BAND_BITS = 10


def exact_medians(df: DataFrame, keys: Sequence[str], values_col: str) -> DataFrame:
    """Return `value_count`, `value_sum` and `median`, grouped by non-null `keys`.

    `values_col` names a column of integer arrays; null elements are ignored. `df` is read more than once, so it
    should be materialized.
    """
    key_sizes = df.groupBy(*keys).agg(F.expr(f"sum(array_size({values_col})) AS items"))
    hot_keys, hot_key_count = materialize_counted(
        key_sizes.filter(f"items > {MOST_VALUES_IN_ONE_SORT}")
    )
    df = df.selectExpr(*keys, f"array_compact({values_col}) AS numbers")
    if not hot_key_count:
        return _medians_by_sorting(df, keys)
    hot_keys = broadcast_if_small(hot_keys, hot_key_count)
    non_hot_medians = _medians_by_sorting(
        df.join(hot_keys, list(keys), "left_anti"), keys
    )
    return non_hot_medians.unionByName(
        _medians_by_histogram(df.join(hot_keys, list(keys), "left_semi"), keys)
    )


def _medians_by_sorting(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return (
        df.groupBy(*keys)
        .agg(
            F.expr("sum(array_size(numbers)) AS value_count"),
            F.expr("sort_array(flatten(collect_list(numbers))) AS numbers"),
        )
        .filter("value_count > 0")
        .selectExpr(
            *keys,
            "value_count",
            "aggregate(numbers, 0L, (so_far, number) -> so_far + number) AS value_sum",
            "(numbers[int((value_count - 1) DIV 2)] + numbers[int(value_count DIV 2)]) / 2 AS median",
        )
    )


def _medians_by_histogram(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Find the median from counts per bucket, then counts per value in its bucket. Only counts are shuffled."""
    partition_cols = ", ".join(keys)
    values = df.selectExpr(*keys, "explode(numbers) AS number").selectExpr(
        "*", f"shiftright(number, {BAND_BITS}) AS band"
    )
    contains_median = "2 * (below + copies) >= value_count AND 2 * below <= value_count"
    median_buckets, bucket_count = materialize_counted(
        values.groupBy(*keys, "band")
        .agg(F.expr("count(*) AS copies"), F.expr("sum(number) AS value_sum"))
        .selectExpr(
            *keys,
            "band",
            "copies",
            f"sum(copies) OVER (PARTITION BY {partition_cols} ORDER BY band) - copies AS below",
            f"sum(copies) OVER (PARTITION BY {partition_cols}) AS value_count",
            f"sum(value_sum) OVER (PARTITION BY {partition_cols}) AS value_sum",
        )
        .filter(contains_median)
        .drop("copies")
    )
    return (
        values.join(broadcast_if_small(median_buckets, bucket_count), [*keys, "band"])
        .groupBy(*median_buckets.columns, "number")
        .agg(F.expr("count(*) AS copies"))
        .selectExpr(
            "* EXCEPT (below)",
            f"below + sum(copies) OVER (PARTITION BY {partition_cols}, band ORDER BY number) - copies AS below",
        )
        .filter(contains_median)
        .groupBy(*keys, "value_count", "value_sum")
        .agg(F.expr("avg(number) AS median"))
    )
