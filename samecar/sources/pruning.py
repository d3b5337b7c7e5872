"""Predicate pushdown for reading only the part of a stored table affected by a small update."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MOST_LISTED_VALUES = 1_000


def build_pushdown_filter(keys: DataFrame, column: str) -> Column:
    """Build a predicate covering every value of `column` in `keys`: an IN list, or a range if there are too many.

    Unlike a join, the predicate is pushed down to the scan, which skips files and pages that cannot match.
    """
    values = [
        value
        for (value,) in keys.select(column)
        .distinct()
        .limit(MOST_LISTED_VALUES + 1)
        .collect()
    ]
    if len(values) <= MOST_LISTED_VALUES:
        return F.expr(
            f"{column} IN ({', '.join(f'{int(value)}L' for value in values) or 'NULL'})"
        )
    return F.col(column).between(*keys.agg(F.min(column), F.max(column)).first())
