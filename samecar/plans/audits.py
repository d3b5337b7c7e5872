"""Data quality checks. The delta jobs do not validate their input, so these flag data that would distort results."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from samecar.functions.clock import clock_to_ms
from samecar.functions.lap_sets import (
    LAP_BIT,
    LAP_WORD,
    LAPS_PER_WORD,
    lap_mask_up_to,
    count_leading_laps,
)
from samecar.functions.names import normalize_name
from samecar.keys import ENTRY_KEYS, LAP_KEYS, DRIVER_RACE_KEYS, TEAM_KEYS
from samecar.operators.blocks import explode_lap_blocks
from samecar.operators.laps import timed_blocks
from samecar.runtime import create_literal_df, materialize
from samecar.sources.tables import load_table, load_tables

# The parent table of each key, and the child tables that reference it.
KEY_OWNERS = {
    "race_id": "races",
    "driver_id": "drivers",
    "status_id": "statuses",
    "circuit_id": "circuits",
}
FOREIGN_KEYS = {
    "lap_times": ["race_id", "driver_id"],
    "results": ["race_id", "driver_id", "status_id"],
    "sprint_results": ["race_id", "driver_id", "status_id"],
    "races": ["circuit_id"],
}


def lap_coverage_audit(spark: SparkSession, root: str) -> DataFrame:
    """Validate each driver's lap records against the lap count declared in their race result.

    Total times are simple sums, so a missing row makes a driver look a full lap faster and a duplicate a lap slower.

    Returns one row per failing race and driver with `declared_laps`, `missing_laps` (no positive duration),
    `surplus_laps` (outside the declared range), `repeated_rows` and `first_missing_lap`.
    """
    results, lap_times = load_tables(spark, root, "results", "lap_times")
    declared_laps = results.groupBy(*DRIVER_RACE_KEYS).agg(
        F.expr("max(laps) AS declared_laps")
    )
    lap_bitmaps = lap_times.groupBy(
        *DRIVER_RACE_KEYS, F.expr(f"{LAP_WORD} AS word")
    ).agg(
        F.expr("count(*) AS lap_rows"),
        F.expr(f"bit_or({LAP_BIT}) AS present"),
        F.expr(f"bit_or(if(milliseconds > 0, {LAP_BIT}, 0L)) AS timed"),
    )
    prior_lap_count = (
        "sum(found) OVER (PARTITION BY race_id, driver_id ORDER BY word) - found"
    )
    prior_words_full = f"{prior_lap_count} = {LAPS_PER_WORD} * word"
    return (
        lap_bitmaps.join(declared_laps, DRIVER_RACE_KEYS, "full")
        .selectExpr("*", f"{lap_mask_up_to('declared_laps')} AS expected")
        .selectExpr("*", "bit_count(timed & expected) AS found")
        .selectExpr(
            "*", f"if({prior_words_full}, {count_leading_laps('timed')}, 0) AS unbroken"
        )
        .groupBy(*DRIVER_RACE_KEYS, "declared_laps")
        .agg(
            F.expr(
                "greatest(declared_laps, 0) - coalesce(sum(found), 0) AS missing_laps"
            ),
            F.expr("coalesce(sum(bit_count(present & ~expected)), 0) AS surplus_laps"),
            F.expr("coalesce(sum(lap_rows - bit_count(present)), 0) AS repeated_rows"),
            F.expr("coalesce(sum(unbroken), 0) AS unbroken"),
        )
        .filter("missing_laps + surplus_laps + repeated_rows > 0")
        .selectExpr(
            "* EXCEPT (unbroken)",
            "if(missing_laps > 0, int(unbroken + 1), NULL) AS first_missing_lap",
        )
    )


def result_time_audit(spark: SparkSession, root: str) -> DataFrame:
    """Reconcile each finisher's official race time with the sum of their lap times.

    Only results with a time and at least one timed lap are checked. If a single lap is missing, the
    difference is that lap's duration, so it can be issued as a correction.

    Returns one row per unreconciled result with `missing_laps`, `unexplained_ms` and `problem`: 'restorable'
    (with the lap number in `restorable_lap`), 'incomplete' if multiple laps are missing, or otherwise 'mismatch'.
    """
    results, lap_times = load_tables(spark, root, "results", "lap_times")
    finishers = (
        results.filter("milliseconds IS NOT NULL")
        .selectExpr(
            "result_id", *DRIVER_RACE_KEYS, "laps", "milliseconds AS official_ms"
        )
        .distinct()
    )
    problem_expr = """CASE WHEN unexplained_ms <= 0 OR missing_laps = 0 THEN 'mismatch'
                      WHEN missing_laps = 1 THEN 'restorable'
                      ELSE 'incomplete' END AS problem"""
    return (
        explode_lap_blocks(timed_blocks(lap_times).join(finishers, DRIVER_RACE_KEYS))
        .filter("lap <= laps")
        .groupBy(*finishers.columns)
        .agg(
            F.expr("laps - count(*) AS missing_laps"),
            F.expr("official_ms - sum(milliseconds) AS unexplained_ms"),
            F.expr("laps * (laps + 1L) DIV 2 - sum(lap) AS missing_numbers_sum"),
        )
        .filter("missing_laps > 0 OR unexplained_ms != 0")
        .selectExpr("*", problem_expr)
        .selectExpr(
            "result_id",
            *DRIVER_RACE_KEYS,
            "problem",
            "missing_laps",
            "unexplained_ms",
            "if(problem = 'restorable', int(missing_numbers_sum), NULL) AS restorable_lap",
        )
    )


def entry_conflict_audit(spark: SparkSession, root: str) -> DataFrame:
    """Find drivers without exactly one complete result in a race, which can cause incorrect teammate pairings.

    Returns one row per affected race and driver with the most severe `problem` ('several_teams', 'entered_again',
    'incomplete' or 'copied'), `row_count`, `entry_count`, `team_count`, `lowest_laps` and `highest_laps`.
    """
    problem_expr = """CASE WHEN team_count > 1 THEN 'several_teams'
                      WHEN entry_count > 1 THEN 'entered_again'
                      WHEN team_count = 0 OR lowest_laps IS NULL THEN 'incomplete'
                      WHEN row_count > 1 THEN 'copied' END AS problem"""
    # Rows that share a result_id are duplicates, so the first aggregation yields one row per ID.
    return (
        load_table(spark, root, "results")
        .groupBy(*ENTRY_KEYS, "result_id", "laps")
        .agg(F.expr("count(*) AS copies"))
        .groupBy(*DRIVER_RACE_KEYS)
        .agg(
            F.expr("sum(copies) AS row_count"),
            F.expr("count(*) AS entry_count"),
            F.expr("count(DISTINCT constructor_id) AS team_count"),
            F.expr("min(laps) AS lowest_laps"),
            F.expr("max(laps) AS highest_laps"),
        )
        .selectExpr(*DRIVER_RACE_KEYS, problem_expr, "* EXCEPT (race_id, driver_id)")
        .filter("problem IS NOT NULL")
    )


def orphan_key_audit(spark: SparkSession, root: str) -> DataFrame:
    """Count rows that reference a nonexistent race, driver, status or circuit. Inner joins drop these rows.

    Returns one row per key in `FOREIGN_KEYS`, even if it has no violations: `table_name`, `column_name`,
    `row_count`, `null_rows`, `orphan_rows` and the number of distinct `orphan_ids`.
    """
    tables = {
        name: load_table(spark, root, name)
        for name in {*FOREIGN_KEYS, *KEY_OWNERS.values()}
    }

    def unpivot_keys(table: str, keys: list[str]) -> DataFrame:
        return (
            tables[table]
            .unpivot([], keys, "column_name", "id")
            .selectExpr(f"'{table}' AS table_name", "*")
        )

    parent_keys = reduce(
        DataFrame.union,
        (unpivot_keys(parent, [key]) for key, parent in KEY_OWNERS.items()),
    )
    child_keys = reduce(
        DataFrame.union,
        (unpivot_keys(table, keys) for table, keys in FOREIGN_KEYS.items()),
    )
    fk_rows = (
        {"table_name": table, "column_name": key}
        for table, keys in FOREIGN_KEYS.items()
        for key in keys
    )
    return (
        child_keys.groupBy("table_name", "column_name", "id")
        .agg(F.expr("count(*) AS uses"))
        .join(
            parent_keys.selectExpr("column_name", "id", "true AS known"),
            ["column_name", "id"],
            "left",
        )
        # Add a placeholder row per foreign key so that empty tables still appear in the output.
        .unionByName(
            create_literal_df(spark, fk_rows, "table_name string, column_name string"),
            allowMissingColumns=True,
        )
        .groupBy("table_name", "column_name")
        .agg(
            F.expr("coalesce(sum(uses), 0) AS row_count"),
            F.expr("coalesce(sum(if(id IS NULL, uses, 0)), 0) AS null_rows"),
            F.expr("sum(if(id IS NOT NULL AND known IS NULL, uses, 0)) AS orphan_rows"),
            F.expr("count_if(id IS NOT NULL AND known IS NULL) AS orphan_ids"),
        )
    )


def clock_text_audit(spark: SparkSession, root: str) -> DataFrame:
    """Cross-check each lap's duration against its time string, such as `1:31.204`.

    Returns inconsistent laps with `milliseconds`, `text_ms` and `problem`: 'unreadable' if the string cannot be
    parsed, 'restorable' if only the string has a positive duration, or otherwise 'mismatch'.
    """
    problem_expr = """CASE WHEN text_ms IS NULL THEN 'unreadable'
                      WHEN coalesce(milliseconds, 0) <= 0 AND text_ms > 0 THEN 'restorable'
                      ELSE 'mismatch' END AS problem"""
    return (
        load_table(spark, root, "lap_times")
        .filter("time_text IS NOT NULL")
        .withColumn("text_ms", clock_to_ms("time_text"))
        .filter("(text_ms = milliseconds) IS NOT TRUE")
        .selectExpr(*LAP_KEYS, problem_expr, "milliseconds", "text_ms")
        .distinct()
    )


def feed_delay_profile(spark: SparkSession, root: str) -> DataFrame:
    """Profile late-arriving lap records by days since the race, to decide when a race is safe to process.

    Returns one row per season and `days_late` with the `lap_rows` logged that day and `share_logged`, the
    cumulative fraction of the season's rows. Rows with a null `logged_at` or an unknown race are excluded.
    """
    lap_times, races = load_tables(spark, root, "lap_times", "races")
    sum_over_season = "sum(lap_rows) OVER (PARTITION BY season {})".format
    return (
        lap_times.filter("logged_at IS NOT NULL")
        .groupBy("race_id", F.expr("date(logged_at) AS logged_on"))
        .agg(F.expr("count(*) AS lap_rows"))
        .join(races, "race_id")
        .groupBy(
            "season", F.expr("greatest(datediff(logged_on, race_date), 0) AS days_late")
        )
        .agg(F.expr("sum(lap_rows) AS lap_rows"))
        .selectExpr(
            "*",
            f"{sum_over_season('ORDER BY days_late')} / {sum_over_season('')} AS share_logged",
        )
    )


def duplicate_driver_records(spark: SparkSession, root: str) -> DataFrame:
    """Find people with multiple driver IDs. Duplicate IDs break paths through that driver in the teammate graph.

    Records are matched on birth date, forename and surname, ignoring case, accents and surrounding spaces.

    Returns one row per affected ID with `person_id` (the lowest matching ID), the person's number of `records`
    and the number of `races` entered under this ID.
    """
    drivers, results = load_tables(spark, root, "drivers", "results")
    match_keys = ["dob", "forename", "surname"]
    normalized = materialize(
        drivers.dropna(subset=match_keys).select(
            "driver_id",
            "dob",
            normalize_name("forename").alias("forename"),
            normalize_name("surname").alias("surname"),
        )
    )
    people = normalized.groupBy(*match_keys).agg(
        F.expr("min(driver_id) AS person_id"), F.expr("count(*) AS records")
    )
    race_counts = results.groupBy("driver_id").agg(
        F.expr("count(DISTINCT race_id) AS races")
    )
    return (
        normalized.join(people.filter("records > 1"), match_keys)
        .join(race_counts, "driver_id", "left")
        .selectExpr("driver_id", "person_id", "records", "coalesce(races, 0) AS races")
    )


def laps_lost_by_status(spark: SparkSession, root: str) -> DataFrame:
    """Count the laps excluded by the team lap cap, grouped by the status of the team's first car to stop.

    Returns one row per `status_text` with the number of `teams` affected, `laps_lost` (laps their other cars
    drove beyond the cap) and `wiped_out` (teams that lost every lap because the first car completed none).
    """
    results, statuses = load_tables(spark, root, "results", "statuses")
    return (
        results.filter("constructor_id IS NOT NULL AND laps IS NOT NULL")
        .groupBy(*ENTRY_KEYS)
        .agg(
            F.expr("max(laps) AS laps"),
            F.expr("min(struct(laps, result_id, status_id)) AS first_out"),
        )
        .groupBy(*TEAM_KEYS)
        .agg(
            F.expr("count(*) AS cars"),
            F.expr("sum(laps) AS laps"),
            F.expr("min(first_out) AS first_out"),
        )
        .selectExpr(
            "cars",
            "laps - cars * first_out.laps AS lost",
            "first_out.laps AS cap",
            "first_out.status_id",
        )
        .filter("cars > 1 AND lost > 0")
        .join(statuses, "status_id", "left")
        .groupBy(F.expr("coalesce(status_text, 'unknown') AS status_text"))
        .agg(
            F.expr("count(*) AS teams"),
            F.expr("sum(lost) AS laps_lost"),
            F.expr("count_if(cap <= 0) AS wiped_out"),
        )
    )
