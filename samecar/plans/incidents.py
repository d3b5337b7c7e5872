"""Detect laps that were slow for reasons other than the driver's pace."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from samecar.keys import LAP_KEYS, DRIVER_RACE_KEYS
from samecar.operators import race_events
from samecar.operators.deltas import distinct_entries
from samecar.sources.tables import load_table, load_tables

FOLLOWING_MS = 1_000
SHORTEST_SPELL = 3


def neutralised_periods(spark: SparkSession, root: str) -> DataFrame:
    """Infer cautions and stoppages from the pace of the whole field, since the source tables do not record them.

    A lap number is slow if its median lap time exceeds 1.25 times the race median. Consecutive slow laps are
    grouped into a period.

    Returns one row per period with `first_lap`, `last_lap`, the number of `timed_laps` and `peak_ratio`, the
    maximum ratio of lap median to race median.
    """
    return (
        race_events.slow_field_laps(load_table(spark, root, "lap_times"))
        .selectExpr(
            "*", "lap - row_number() OVER (PARTITION BY race_id ORDER BY lap) AS period"
        )
        .groupBy("race_id", "period")
        .agg(
            F.expr("min(lap) AS first_lap"),
            F.expr("max(lap) AS last_lap"),
            F.expr("sum(timed_laps) AS timed_laps"),
            F.expr("max(ratio) AS peak_ratio"),
        )
        .drop("period")
    )


def pit_stop_laps(spark: SparkSession, root: str) -> DataFrame:
    """Infer pit stops from lap times by finding laps on which one car was slow and the field was not.

    A lap after the first is slow if it exceeds 107% of the driver's fastest lap of the race. It counts as a stop
    if more than half of the field's laps with that lap number were not slow. Spins produce false positives,
    and stops under caution are not detected.

    Returns `race_id`, `driver_id`, `lap` and `lost_ms`, the time lost relative to that fastest lap.
    """
    return race_events.pit_stop_laps(load_table(spark, root, "lap_times"))


def pit_stop_audit(spark: SparkSession, root: str) -> DataFrame:
    """Reconcile the stops logged in the `pit_stops` table with those inferred by `pit_stop_laps`.

    Returns each lap found in either source with the logged `pit_ms`, the inferred `lost_ms` and a `verdict`:
    'confirmed' if in both; 'booked_late' for an inferred-only lap and a logged-only lap immediately after it;
    otherwise 'unlogged' (inferred only) or 'unseen' (logged only).
    """
    lap_times, pit_stops = load_tables(spark, root, "lap_times", "pit_stops")
    logged_stops = pit_stops.selectExpr(
        *LAP_KEYS, "milliseconds AS pit_ms", "true AS logged"
    ).distinct()
    lap_window = "OVER (PARTITION BY race_id, driver_id ORDER BY lap)"
    verdict_expr = f"""CASE WHEN logged AND lost_ms IS NOT NULL THEN 'confirmed'
                       WHEN logged AND lag(if(logged, NULL, lap)) {lap_window} = lap - 1L THEN 'booked_late'
                       WHEN logged THEN 'unseen'
                       WHEN lead(if(lost_ms IS NULL, lap, NULL)) {lap_window} = lap + 1L THEN 'booked_late'
                       ELSE 'unlogged' END AS verdict"""
    return logged_stops.join(
        race_events.pit_stop_laps(lap_times), LAP_KEYS, "full"
    ).selectExpr(*LAP_KEYS, verdict_expr, "pit_ms", "lost_ms")


def traffic_spells(
    spark: SparkSession,
    root: str,
    within_ms: int = FOLLOWING_MS,
    shortest: int = SHORTEST_SPELL,
) -> DataFrame:
    """Detect periods in traffic, when a driver's lap times reflect the pace of the car ahead rather than their own.

    Track order is derived from cumulative lap times, up to a driver's first missing lap. A period is at least
    `shortest` consecutive laps that ended at most `within_ms` behind the same car.

    Returns one row per period with `first_lap`, `last_lap`, `ahead_id`, `mean_gap_ms` and a `teammates` flag.
    """
    lap_times, results = load_tables(spark, root, "lap_times", "results")
    driver_teams = (
        distinct_entries(results)
        .groupBy(*DRIVER_RACE_KEYS)
        .agg(F.expr("collect_set(constructor_id) AS teams"))
    )
    return (
        race_events.following_laps(lap_times, within_ms)
        .selectExpr(
            "*",
            "lap - row_number() OVER (PARTITION BY race_id, driver_id, ahead_id ORDER BY lap) AS spell",
        )
        .groupBy(*DRIVER_RACE_KEYS, "ahead_id", "spell")
        .agg(
            F.expr("min(lap) AS first_lap"),
            F.expr("max(lap) AS last_lap"),
            F.expr("avg(gap_ms) AS mean_gap_ms"),
        )
        .filter(f"last_lap - first_lap + 1 >= {int(shortest)}")
        .join(driver_teams, DRIVER_RACE_KEYS, "left")
        .join(
            driver_teams.toDF("race_id", "ahead_id", "ahead_teams"),
            ["race_id", "ahead_id"],
            "left",
        )
        .selectExpr("*", "arrays_overlap(teams, ahead_teams) IS TRUE AS teammates")
        .select(
            *DRIVER_RACE_KEYS,
            "first_lap",
            "last_lap",
            "ahead_id",
            "mean_gap_ms",
            "teammates",
        )
    )
