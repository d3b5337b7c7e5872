"""Time deltas between teammates at entry, race, lap, season and career level."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from samecar.keys import PAIR_KEYS, DRIVER_RACE_KEYS, TEAM_KEYS
from samecar.operators import deltas, laps, race_events
from samecar.operators.medians import exact_medians
from samecar.operators.pairing import pair_drivers, with_reversed_pairs
from samecar.plans import inputs
from samecar.runtime import materialize
from samecar.sources.edges import save_edges
from samecar.sources.tables import load_table, load_tables

HALF_LIFE_DAYS = 730


def teammate_pairs(spark: SparkSession, root: str) -> DataFrame:
    """List pairs of drivers who entered the same race for the same constructor.

    Reads only `results`, so pairs without timing data are included. Entries are deduplicated, and a driver
    entered by two teams is paired in both.

    Returns `race_id`, `constructor_id`, `driver_id` and `rival_id`, with each pair in both orders.
    """
    return deltas.teammate_pairs(load_table(spark, root, "results")).drop("laps")


def comparable_laps(spark: SparkSession, root: str) -> DataFrame:
    """Compute the number of comparable laps for each entry.

    Laps after a teammate has stopped have no baseline for comparison, so every entry is truncated to the
    team's *lap cap*, the minimum lap count among its results.

    Returns each distinct entry with the cap as `laps`, which is null if the team has no recorded lap count.
    """
    return deltas.comparable_laps(load_table(spark, root, "results")).drop("group_size")


def comparable_times(spark: SparkSession, root: str) -> DataFrame:
    """Sum each entry's lap times up to the team's lap cap, the minimum lap count among its cars.

    Lap rows are summed as is, including duplicates and implausible values, which the audits report.

    Returns each distinct entry, including drivers without a teammate, with `laps` (the cap) and `comparable_ms`.
    The time is null if there is no positive cap or no lap time to sum.
    """
    return deltas.comparable_times(*load_tables(spark, root, "results", "lap_times"))


def race_deltas(spark: SparkSession, root: str) -> DataFrame:
    """Compute per-race differences between teammates' `comparable_times`, the basis of every comparison.

    Returns one row per race, team and ordered pair of timed drivers, with `delta_ms` and the `laps` it covers.
    """
    return inputs.load_race_deltas(spark, root)


def build_teammate_deltas(
    spark: SparkSession, root: str, out: str | None = None, lap_table: str = "lap_times"
) -> DataFrame:
    """Aggregate all `race_deltas` into the edge table, `teammate_lap_deltas`, and write it under `out`.

    Overwrites any existing edge table. If `out` equals `root`, downstream graph jobs read this table instead of
    the lap data. Set `lap_table` to use a different source table, such as `trusted_laps`.

    Returns the stored rows, one per ordered pair, with the compared `laps` and `delta_per_lap` (total delta
    divided by laps).
    """
    per_race_deltas = deltas.race_deltas(
        *load_tables(spark, root, "results", lap_table)
    )
    return save_edges(
        deltas.teammate_edges(per_race_deltas), inputs.resolve_output_root(spark, out)
    )


def season_deltas(spark: SparkSession, root: str) -> DataFrame:
    """Aggregate teammate deltas by season to show trends in relative pace.

    Returns one row per season and ordered pair with `races`, `laps`, `delta_per_lap`, `previous_season` and
    `previous_delta_per_lap`. The previous season is the pair's last one together, which need not be consecutive.
    """
    pair_window = "OVER (PARTITION BY driver_id, rival_id ORDER BY season)"
    return (
        inputs.load_dated_deltas(spark, root)
        .groupBy("season", *PAIR_KEYS)
        .agg(
            F.expr("count(DISTINCT race_id) AS races"),
            F.expr("sum(laps) AS laps"),
            F.expr("sum(delta_ms) / sum(laps) AS delta_per_lap"),
        )
        .selectExpr(
            "*",
            f"lag(season) {pair_window} AS previous_season",
            f"lag(delta_per_lap) {pair_window} AS previous_delta_per_lap",
        )
    )


def matched_lap_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Compute lap-by-lap and cumulative gaps between teammates in each race.

    Laps are matched by lap number and dropped if missing for either driver. The team's lap cap is not
    applied.

    Returns one row per race, pair (lower id first) and lap with `lap_gap_ms` and its running sum, `running_gap_ms`.
    """
    results, lap_times = load_tables(spark, root, "results", "lap_times")
    return laps.running_lap_gaps(laps.gap_blocks(results, laps.timed_blocks(lap_times)))


def clean_pace_deltas(spark: SparkSession, root: str) -> DataFrame:
    """Compare teammates on clean laps only, since one slow pit stop can outweigh a whole race of small gaps.

    A lap is clean if it is not the first and both drivers were within 107% of their own fastest lap of the race.

    Returns one row per ordered pair with the number of clean `laps`, `mean_gap_ms` and the exact `median_gap_ms`.
    """
    gaps = materialize(
        laps.clean_gap_blocks(*load_tables(spark, root, "results", "lap_times")).select(
            *PAIR_KEYS, "gaps"
        )
    )
    summary = exact_medians(gaps, PAIR_KEYS, "gaps").selectExpr(
        *PAIR_KEYS,
        "value_count AS laps",
        "value_sum / value_count AS mean_gap_ms",
        "median AS median_gap_ms",
    )
    return with_reversed_pairs(summary, ["mean_gap_ms", "median_gap_ms"])


def same_strategy_deltas(spark: SparkSession, root: str) -> DataFrame:
    """Measure the effect of pit strategy on each delta, since edges assume that teammates stop equally often.

    A race is *like for like* if both drivers have the same number of `pit_stop_laps` up to the team's lap cap.

    Returns one row per ordered pair with the edge's `laps` and `delta_per_lap`, plus `like_for_like_laps` and
    `like_for_like_delta_per_lap` over those races only. The latter is null if there are no such races.
    """
    results, lap_times = load_tables(spark, root, "results", "lap_times")
    entry_times = deltas.timed_entries(deltas.comparable_laps(results), lap_times)
    stop_counts = (
        entry_times.join(race_events.pit_stop_laps(lap_times), DRIVER_RACE_KEYS, "left")
        .groupBy(*entry_times.columns)
        .agg(F.expr("count_if(lap <= laps) AS stops"))
    )
    return (
        pair_drivers(stop_counts, TEAM_KEYS, ["comparable_ms", "stops"])
        .selectExpr(
            *PAIR_KEYS,
            "laps",
            "comparable_ms - rival_comparable_ms AS ms",
            "int(stops = rival_stops) AS alike",
        )
        .groupBy(*PAIR_KEYS)
        .agg(
            F.expr("sum(laps) AS laps"),
            F.expr("sum(ms) / sum(laps) AS delta_per_lap"),
            F.expr("sum(alike * laps) AS like_for_like_laps"),
            F.expr(
                "try_divide(sum(alike * ms), sum(alike * laps)) AS like_for_like_delta_per_lap"
            ),
        )
    )


def recency_weighted_deltas(
    spark: SparkSession, root: str, half_life_days: float = HALF_LIFE_DAYS
) -> DataFrame:
    """Estimate current teammate deltas by weighting races with exponential time decay.

    A race's weight halves every `half_life_days`, measured back from the latest date in `races`.

    Returns one row per ordered pair with the weighted `effective_laps` and `delta_per_lap`, and `last_date`, the
    date of their latest compared race.
    """
    latest_race_date = load_table(spark, root, "races").agg(F.max("race_date")).scalar()
    return (
        inputs.load_dated_deltas(spark, root)
        .withColumn(
            "weight",
            F.pow(0.5, F.datediff(latest_race_date, "race_date") / half_life_days),
        )
        .groupBy(*PAIR_KEYS)
        .agg(
            F.expr("sum(weight * laps) AS effective_laps"),
            F.expr(
                "try_divide(sum(weight * delta_ms), sum(weight * laps)) AS delta_per_lap"
            ),
            F.expr("max(race_date) AS last_date"),
        )
    )


def sprint_inclusive_deltas(spark: SparkSession, root: str) -> DataFrame:
    """Compute teammate deltas across both main races and sprints.

    Sprints have a total time but no lap rows, so they are included only if both cars have the same lap count.

    Returns one row per ordered pair with `race_laps`, `sprint_laps`, `sprint_delta_per_lap` and the combined
    `delta_per_lap`.
    """
    sprint_deltas = (
        deltas.first_entry_pairs(
            load_table(spark, root, "sprint_results"), ["laps", "milliseconds"]
        )
        .filter("laps > 0 AND laps = rival_laps")
        .selectExpr(
            *PAIR_KEYS,
            "laps AS sprint_laps",
            "milliseconds - rival_milliseconds AS sprint_ms",
        )
        .filter("sprint_ms IS NOT NULL")
    )
    return (
        inputs.load_race_deltas(spark, root)
        .unionByName(sprint_deltas, allowMissingColumns=True)
        .groupBy(*PAIR_KEYS)
        .agg(
            F.expr("coalesce(sum(laps), 0) AS race_laps"),
            F.expr("coalesce(sum(sprint_laps), 0) AS sprint_laps"),
            F.expr("sum(sprint_ms) / sum(sprint_laps) AS sprint_delta_per_lap"),
            F.expr(
                "sum(coalesce(delta_ms, sprint_ms)) / sum(coalesce(laps, sprint_laps)) AS delta_per_lap"
            ),
        )
    )


def head_to_head(spark: SparkSession, root: str) -> DataFrame:
    """Compute teammates' head-to-head records from `results` alone, so races without timing data are included.

    Entries are deduplicated by keeping the lowest `result_id`. Ties and pit-lane starts count for neither driver.

    Returns one row per ordered pair with the `meetings`, `finished_ahead` and `started_ahead` counts, and the
    `points` and `rival_points` totals.
    """
    return (
        deltas.first_entry_pairs(
            load_table(spark, root, "results"), ["position_order", "grid", "points"]
        )
        .groupBy(*PAIR_KEYS)
        .agg(
            F.expr("count(*) AS meetings"),
            F.expr("count_if(position_order < rival_position_order) AS finished_ahead"),
            F.expr("count_if(grid > 0 AND grid < rival_grid) AS started_ahead"),
            F.expr("coalesce(sum(points), 0) AS points"),
            F.expr("coalesce(sum(rival_points), 0) AS rival_points"),
        )
    )


def edge_standard_errors(spark: SparkSession, root: str) -> DataFrame:
    """Estimate the standard error of each edge from its race-to-race variance.

    Returns one row per ordered pair with the number of `comparisons`, `delta_per_lap`, its ratio-estimator
    `standard_error` (null for a single race) and `extreme_race_id`, the race with the largest absolute delta
    and so the first to investigate.
    """
    return deltas.edges_with_errors(inputs.load_race_deltas(spark, root)).drop("laps")
