"""Jobs that compute driver ratings which, unlike chain comparisons, are consistent across the whole network."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from samecar.keys import DRIVER_RACE_KEYS
from samecar.operators import ratings
from samecar.operators.deltas import distinct_entries
from samecar.operators.laps import flying_blocks, flying_laps
from samecar.operators.linear import fit_differences
from samecar.plans import inputs
from samecar.runtime import materialize
from samecar.sources.tables import load_tables

AVERAGE_LAP_MS = 90_000
EFFECT_PENALTY = 1
CAR = ["constructor_id", "season"]


def least_squares_ratings(
    spark: SparkSession, root: str, penalty: float = ratings.PACE_PENALTY
) -> DataFrame:
    """Fit one lap time per driver by least squares over all edges, weighted by lap count.

    The regularisation `penalty` shrinks drivers with little data towards the average.

    Returns one row per driver with an edge: `rated_lap_ms` (their lap time on a scale where the network average is
    90 seconds) and the number of `laps` it is based on.
    """
    edges = inputs.edges(spark, root)
    return (
        ratings.pace_offsets(edges, penalty)
        .selectExpr("driver_id", f"{AVERAGE_LAP_MS} + offset_ms AS rated_lap_ms")
        .join(edges.groupBy("driver_id").agg(F.expr("sum(laps) AS laps")), "driver_id")
    )


def dominance_scores(spark: SparkSession, root: str) -> DataFrame:
    """Rate drivers by PageRank over head-to-head wins, so an outlier gap counts no more than any other win.

    Each race between teammates adds a link from the loser to the winner.

    Returns one row per compared driver, with `score` (normalised to a mean of 1), `wins` and `losses`.
    """
    return ratings.dominance(
        materialize(ratings.duel_records(inputs.load_race_deltas(spark, root)))
    )


def duel_strengths(spark: SparkSession, root: str) -> DataFrame:
    """Fit a Bradley-Terry model to teammate head-to-head results, giving win probabilities for any two drivers.

    Returns one row per compared driver, with `strength`, `wins` and `losses`. In equal cars, a beats b with
    probability `strength(a) / (strength(a) + strength(b))`.
    """
    return ratings.bradley_terry(
        materialize(ratings.duel_records(inputs.load_race_deltas(spark, root)))
    )


def season_elo_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Compute each driver's Elo rating by season from their races against teammates.

    Ratings start at 1500 and are updated once at the end of each season.

    Returns one row per driver and season raced, with the number of `duels`, `rating_before` and `rating_after`.
    """
    return ratings.season_elo(inputs.load_dated_deltas(spark, root))


def driver_car_effects(spark: SparkSession, root: str) -> DataFrame:
    """Decompose race pace into driver and car effects.

    Ridge regression models a driver's mean clean lap time, relative to the field, as one effect per driver plus
    one per constructor and season. Only championship races are included.

    Returns one row per driver, constructor and season, with `observations`, `driver_index` and `car_index`. An
    index of 99 is one percent faster than the field.
    """
    paces = _compute_relative_paces(
        *load_tables(spark, root, "results", "lap_times", "races")
    )
    driver_car_paces = paces.groupBy("driver_id", *CAR).agg(
        F.expr("count(*) AS weight"), F.expr("avg(pace) AS target")
    )
    # Solve for the negated car effect, so that the sum of effects can be fitted as a difference.
    terms = materialize(_add_coefficient_ids(materialize(driver_car_paces)))
    effects = fit_differences(terms, EFFECT_PENALTY, two_sided=True)
    return (
        terms.join(effects.selectExpr("node AS a", "100 + value AS driver_index"), "a")
        .join(effects.selectExpr("node AS b", "100 - value AS car_index"), "b")
        .selectExpr(
            "driver_id", *CAR, "weight AS observations", "driver_index", "car_index"
        )
    )


def _add_coefficient_ids(driver_car_paces: DataFrame) -> DataFrame:
    """Add surrogate keys for drivers (`a`, even) and cars (`b`, odd) to minimise the data shuffled per iteration."""
    drivers = (
        driver_car_paces.select("driver_id")
        .distinct()
        .selectExpr("*", "2 * monotonically_increasing_id() AS a")
    )
    cars = (
        driver_car_paces.select(*CAR)
        .distinct()
        .selectExpr("struct(*) AS car", "2 * monotonically_increasing_id() + 1 AS b")
    )
    with_driver_keys = driver_car_paces.join(materialize(drivers), "driver_id")
    return (
        with_driver_keys.withColumn("car", F.struct(*CAR))
        .join(materialize(cars), "car")
        .drop("car")
    )


def _compute_relative_paces(
    results: DataFrame, lap_times: DataFrame, races: DataFrame
) -> DataFrame:
    """Compute each championship entry's mean clean lap time, in log percent above the race average."""
    clean_laps = flying_laps(flying_blocks(lap_times)).filter("clean")
    log_paces = clean_laps.groupBy(*DRIVER_RACE_KEYS).agg(
        F.expr("100 * ln(avg(milliseconds)) AS log_pace")
    )
    entry_paces = materialize(
        distinct_entries(results)
        .join(log_paces, DRIVER_RACE_KEYS)
        .join(
            races.filter("series_id IS NOT NULL").select("race_id", "season"), "race_id"
        )
    )
    race_averages = entry_paces.groupBy("race_id").agg(
        F.expr("avg(log_pace) AS field_pace")
    )
    return entry_paces.join(race_averages, "race_id").selectExpr(
        "driver_id", *CAR, "log_pace - field_pace AS pace"
    )
