"""Resolve stewards' corrections to lap times."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from samecar.keys import LAP_KEYS


def rulings(corrections: DataFrame) -> DataFrame:
    """Return the latest correction for each lap, along with the lap's number of correction rows.

    Selects the latest `issued_at`, treating null as the earliest, and breaks ties by the highest `correction_id`.
    `milliseconds` is null for a voided lap. Supports both batch and streaming DataFrames.
    """
    return (
        corrections.groupBy(*LAP_KEYS)
        .agg(
            F.expr(
                "max(struct(issued_at, correction_id, voided IS TRUE AS voided, milliseconds)) AS ruling"
            ),
            F.expr("count(*) AS corrections"),
        )
        .selectExpr(
            *LAP_KEYS,
            "ruling.correction_id",
            "ruling.voided",
            "if(ruling.voided, NULL, ruling.milliseconds) AS milliseconds",
            "corrections",
            "ruling.issued_at",
        )
    )
