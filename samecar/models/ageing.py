"""Model the effect of age on pace using the gaps between older and younger teammates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from samecar.plans import inputs
from samecar.sources.tables import load_table

DAYS_PER_YEAR = 365.25
BASE_AGE = 30
YOUNGEST, OLDEST = 18, 45


def with_ages(deltas: DataFrame, drivers: DataFrame) -> DataFrame:
    """Add `age_days` and `rival_age_days` as of `race_date`; null where a birth date is unknown."""
    birth_dates = drivers.select("driver_id", "dob")
    return (
        deltas.join(birth_dates, "driver_id", "left")
        .join(birth_dates.toDF("rival_id", "rival_dob"), "rival_id", "left")
        .selectExpr(
            *deltas.columns,
            "datediff(race_date, dob) AS age_days",
            "datediff(race_date, rival_dob) AS rival_age_days",
        )
    )


# Differences between teammates in x and x squared, where x is age in years minus BASE_AGE.
AGE_GAP = f"((age_days - rival_age_days) / {DAYS_PER_YEAR}d)"
SQUARED_AGE_GAP = (
    f"({AGE_GAP} * ((age_days + rival_age_days) / {DAYS_PER_YEAR}d - {2 * BASE_AGE}))"
)


def age_curve(spark: SparkSession, root: str) -> DataFrame:
    """Estimate the effect of age on lap time by fitting a quadratic to the gaps between teammates of different ages.

    Uses least squares weighted by lap count. The normal equations need only five sums, so one aggregation suffices.
    Rows are returned only if the solution is unique, which requires combined age to vary across pairs of unequal
    age. That check uses whole days to avoid rounding errors.

    Returns one row per `age` from 18 to 45 with `gap_ms`, the time lost per lap relative to a 30-year-old, and the
    number of `comparisons` used in the fit.
    """
    deltas = inputs.load_dated_deltas(spark, root).filter("driver_id < rival_id")
    combined_age = "if(age_days != rival_age_days, age_days + rival_age_days, NULL)"
    sums = (
        with_ages(deltas, load_table(spark, root, "drivers"))
        .selectExpr("*", f"{AGE_GAP} AS u", f"{SQUARED_AGE_GAP} AS v")
        .filter("u IS NOT NULL")
        .selectExpr(
            "count(*) AS comparisons",
            f"min({combined_age}) < max({combined_age}) AS is_unique",
            "sum(laps * u * u) AS uu",
            "sum(laps * u * v) AS uv",
            "sum(laps * v * v) AS vv",
            "sum(delta_ms * u) AS uy",
            "sum(delta_ms * v) AS vy",
        )
    )
    centred_age = f"(age - {BASE_AGE})"
    return (
        sums.filter("is_unique")
        .selectExpr(
            "comparisons",
            "(uy * vv - vy * uv) / (uu * vv - uv * uv) AS slope",
            "(vy * uu - uy * uv) / (uu * vv - uv * uv) AS bend",
            f"explode(sequence({YOUNGEST}, {OLDEST})) AS age",
        )
        .selectExpr(
            "age",
            f"slope * {centred_age} + bend * {centred_age} * {centred_age} + 0d AS gap_ms",
            "comparisons",
        )
    )
