"""Driver career metrics: team history, rolling form and championship standings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from samecar.keys import ENTRY_KEYS, DRIVER_RACE_KEYS, TEAM_KEYS
from samecar.operators import deltas
from samecar.operators.laps import TIMED_LAP_CONDITION
from samecar.operators.ordered import running_totals
from samecar.plans import inputs
from samecar.runtime import materialize, task_count
from samecar.sources.tables import load_tables

FORM_RACES = 5
DRIVER = ["driver_id"]
CHAMPIONSHIP = ["series_id", "season"]
# Limit task size: the distinct race count holds four wide keys per entry in memory.
LEAST_ENTRIES_PER_TASK = 10_000
MOST_ENTRIES_PER_TASK = 100_000


def driver_team_spells(spark: SparkSession, root: str) -> DataFrame:
    """Group each driver's consecutive entries with the same constructor into spells (gaps and islands).

    Entries are ordered by race date. A break from racing does not end a spell, but returning to a former team starts
    a new one. Each transfer links two teams in the teammate graph.

    Returns one row per driver and `spell_no` with `constructor_id`, `first_date`, `last_date`, `races` and
    `next_date` (the start of the next spell).
    """
    results, races = load_tables(spark, root, "results", "races")
    entries = deltas.distinct_entries(results)
    dated_entries = entries.join(races.select("race_id", "race_date"), "race_id")
    numbered_entries = running_totals(
        dated_entries, DRIVER, ["race_date", *TEAM_KEYS], entry_no="1"
    )
    next_entries = numbered_entries.selectExpr(
        "driver_id",
        "entry_no - 1 AS entry_no",
        "constructor_id AS next_team",
        "race_date AS next_date",
    )
    flagged_entries = numbered_entries.join(
        next_entries, ["driver_id", "entry_no"], "left"
    ).selectExpr(
        "* EXCEPT (next_team)",
        "int(constructor_id IS DISTINCT FROM next_team) AS leaves",
    )
    return (
        running_totals(flagged_entries, DRIVER, ["entry_no"], spells_ended="leaves")
        .groupBy(
            "driver_id",
            F.expr("int(1 + spells_ended - leaves) AS spell_no"),
            "constructor_id",
        )
        .agg(
            F.expr("min(race_date) AS first_date"),
            F.expr("max(race_date) AS last_date"),
            F.expr("count(*) AS races"),
            F.expr("max(if(leaves = 1, next_date, NULL)) AS next_date"),
        )
    )


def driver_form(
    spark: SparkSession, root: str, form_races: int = FORM_RACES
) -> DataFrame:
    """Compute each driver's per-race, rolling and cumulative delta to teammates to show performance trends.

    Returns one row per driver and race with `race_no`, `race_delta_per_lap`, `form_delta_per_lap` (over the
    last `form_races` races) and `career_delta_per_lap` (over all races to date).
    """
    race_totals = deltas.pooled(
        inputs.load_dated_deltas(spark, root), ["driver_id", "race_date", "race_id"]
    )
    career_totals = running_totals(
        race_totals,
        DRIVER,
        ["race_date", "race_id"],
        race_no="1",
        career_ms="delta_ms",
        career_laps="laps",
    )
    lagged_totals = career_totals.selectExpr(
        "driver_id",
        f"race_no + {int(form_races)} AS race_no",
        "career_ms AS old_ms",
        "career_laps AS old_laps",
    )
    return career_totals.join(
        lagged_totals, ["driver_id", "race_no"], "left"
    ).selectExpr(
        "driver_id",
        "race_id",
        "int(race_no) AS race_no",
        "delta_ms / laps AS race_delta_per_lap",
        "(career_ms - coalesce(old_ms, 0)) / (career_laps - coalesce(old_laps, 0)) AS form_delta_per_lap",
        "career_ms / career_laps AS career_delta_per_lap",
    )


def driver_delta_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Aggregate each driver's delta to teammates by constructor, season and host country.

    Returns one row per driver, `slice_kind` and `slice_value` with `races`, `laps` and `delta_per_lap`. The 'career'
    slice is the overall total, and races with a missing season or country are grouped under 'unknown'.
    """
    results, races, circuits = load_tables(spark, root, "results", "races", "circuits")
    num_partitions = task_count(
        spark, results.count(), LEAST_ENTRIES_PER_TASK, MOST_ENTRIES_PER_TASK
    )
    race_dims = races.join(circuits, "circuit_id", "left").select(
        "race_id", "season", "country"
    )
    slice_expr = """stack(4, 'career', 'all',
                         'constructor', string(constructor_id),
                         'season', coalesce(string(season), 'unknown'),
                         'country', coalesce(country, 'unknown')) AS (slice_kind, slice_value)"""
    return (
        deltas.pooled(inputs.load_race_deltas(spark, root), ENTRY_KEYS)
        .join(race_dims, "race_id", "left")
        .repartition(num_partitions, *DRIVER_RACE_KEYS)
        .selectExpr("*", slice_expr)
        .groupBy("driver_id", "slice_kind", "slice_value")
        .agg(
            F.expr("count(DISTINCT race_id) AS races"),
            F.expr("sum(laps) AS laps"),
            F.expr("sum(delta_ms) / sum(laps) AS delta_per_lap"),
        )
    )


def pace_versus_points(spark: SparkSession, root: str) -> DataFrame:
    """Compare championship standings with driver pace and car pace.

    Returns one row per series, season and driver with `points` from races and sprints, `standing`,
    `delta_per_lap` to teammates and `car_ratio`: the team's best lap time divided by the best of any team,
    averaged over the driver's races.
    """
    results, sprints, lap_times, races = load_tables(
        spark, root, "results", "sprint_results", "lap_times", "races"
    )
    facts = results.select("result_id", *DRIVER_RACE_KEYS, "points").distinct()
    for source_df in (
        sprints.select("result_id", *DRIVER_RACE_KEYS, "points").distinct(),
        deltas.race_deltas(results, lap_times).select(
            *DRIVER_RACE_KEYS, "delta_ms", "laps"
        ),
        _compute_car_pace_ratios(results, lap_times),
    ):
        facts = facts.unionByName(source_df, allowMissingColumns=True)
    # Round the points so that ties do not depend on floating-point summation order.
    season_stats = materialize(
        facts.join(
            races.filter("series_id IS NOT NULL").select("race_id", *CHAMPIONSHIP),
            "race_id",
        )
        .groupBy(*CHAMPIONSHIP, "driver_id")
        .agg(
            F.expr("round(coalesce(sum(points), 0), 9) AS points"),
            F.expr("sum(delta_ms) / sum(laps) AS delta_per_lap"),
            F.expr("avg(car_ratio) AS car_ratio"),
        )
    )
    rank_expr = "1 + sum(drivers) OVER (PARTITION BY series_id, season ORDER BY points DESC) - drivers"
    standings = (
        season_stats.groupBy(*CHAMPIONSHIP, "points")
        .agg(F.expr("count(*) AS drivers"))
        .selectExpr(*CHAMPIONSHIP, "points", f"int({rank_expr}) AS standing")
    )
    return season_stats.join(standings, [*CHAMPIONSHIP, "points"]).select(
        *CHAMPIONSHIP, "driver_id", "points", "standing", "delta_per_lap", "car_ratio"
    )


def _compute_car_pace_ratios(results: DataFrame, lap_times: DataFrame) -> DataFrame:
    """For each entry, compute the ratio of its team's best lap time to the best of any team in the race."""
    entries = deltas.distinct_entries(results)
    driver_best = (
        lap_times.filter(TIMED_LAP_CONDITION)
        .groupBy(*DRIVER_RACE_KEYS)
        .agg(F.expr("min(milliseconds) AS best_ms"))
    )
    team_best = (
        entries.join(driver_best, DRIVER_RACE_KEYS)
        .groupBy(*TEAM_KEYS)
        .agg(F.expr("min(best_ms) AS best_ms"))
    )
    race_best = team_best.groupBy("race_id").agg(F.expr("min(best_ms) AS race_best_ms"))
    return entries.join(team_best.join(race_best, "race_id"), TEAM_KEYS).selectExpr(
        *DRIVER_RACE_KEYS, "best_ms / race_best_ms AS car_ratio"
    )
