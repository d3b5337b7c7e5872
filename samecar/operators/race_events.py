"""Detect race events from lap times: cautions, pit stops and traffic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from samecar.keys import LAP_KEYS, DRIVER_RACE_KEYS
from samecar.operators.blocks import BLOCK_LAPS, per_slot, slot_sum, explode_lap_blocks
from samecar.operators.laps import SLOW_RATIO, flying_blocks, flying_laps, timed_blocks
from samecar.operators.medians import exact_medians
from samecar.runtime import materialize

FIELD_LAP_KEYS = ["race_id", "lap"]
BUCKET_WIDTH_IN_GAPS = 8


def slow_field_laps(lap_times: DataFrame) -> DataFrame:
    """Return the lap numbers whose median lap time exceeds `SLOW_RATIO` times the race median.

    Each row includes its `ratio` to the race median and its sample size, `timed_laps`. A median can be slow only
    if at least half of its laps are, so a count filters out most lap numbers before their medians are computed.
    """
    blocks = materialize(timed_blocks(lap_times))
    race_medians = exact_medians(blocks, ["race_id"], "durations").selectExpr(
        "race_id", "median AS race_median"
    )
    candidate_laps = (
        explode_lap_blocks(blocks.join(race_medians, "race_id"))
        .groupBy(*FIELD_LAP_KEYS, "first_lap", "race_median")
        .agg(
            F.expr(
                f"2 * count_if(milliseconds > {SLOW_RATIO}d * race_median) >= count(*) AS half_slow"
            )
        )
        .filter("half_slow")
    )
    durations = materialize(
        blocks.join(candidate_laps, ["race_id", "first_lap"]).selectExpr(
            *FIELD_LAP_KEYS,
            "race_median",
            "array(durations[int(lap - first_lap)]) AS durations",
        )
    )
    return (
        exact_medians(durations, [*FIELD_LAP_KEYS, "race_median"], "durations")
        .filter(f"median > {SLOW_RATIO}d * race_median")
        .selectExpr(
            *FIELD_LAP_KEYS,
            "value_count AS timed_laps",
            "median / race_median AS ratio",
        )
    )


def pit_stop_laps(lap_times: DataFrame) -> DataFrame:
    """Return the flying laps that were not clean although most of the field ran that lap cleanly.

    `lost_ms` is the time lost against the driver's best lap of the race.
    """
    laps = flying_laps(materialize(flying_blocks(lap_times)))
    clean_field_laps = (
        laps.groupBy(*FIELD_LAP_KEYS)
        .agg(F.expr("2 * count_if(clean) > count(*) AS mostly_clean"))
        .filter("mostly_clean")
    )
    return (
        laps.filter("NOT clean")
        .join(clean_field_laps, FIELD_LAP_KEYS, "left_semi")
        .selectExpr(*LAP_KEYS, "milliseconds - fastest_ms AS lost_ms")
    )


def following_laps(lap_times: DataFrame, within_ms: int) -> DataFrame:
    """Return the laps that a driver ended at most `within_ms` behind the car ahead, with `ahead_id` and `gap_ms`.

    Each lap is partitioned into short elapsed-time buckets, so that a very large race is sorted across many tasks.
    Cars at the end of a bucket are replicated into the next one, so that gaps across the boundary are detected.
    """
    bucket_div = f"DIV {BUCKET_WIDTH_IN_GAPS * max(within_ms, 1)}"
    lag_sql = "lag({}) OVER (PARTITION BY race_id, lap, stretch ORDER BY elapsed_ms, driver_id)".format
    return (
        _elapsed_times(lap_times)
        .selectExpr(
            "*",
            f"explode(sequence(elapsed_ms {bucket_div}, (elapsed_ms + {within_ms}) {bucket_div})) AS stretch",
        )
        .selectExpr(
            "*",
            f"{lag_sql('driver_id')} AS ahead_id",
            f"elapsed_ms - {lag_sql('elapsed_ms')} AS gap_ms",
        )
        .filter(f"stretch = elapsed_ms {bucket_div} AND gap_ms <= {within_ms}")
        .select(*LAP_KEYS, "ahead_id", "gap_ms")
    )


def _elapsed_times(lap_times: DataFrame) -> DataFrame:
    """Return the cumulative `elapsed_ms` after each lap, per driver and race, stopping at the first untimed lap."""
    driver_race_spec = "PARTITION BY race_id, driver_id ORDER BY first_lap"
    preceding_window = (
        f"OVER ({driver_race_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    return (
        timed_blocks(lap_times)
        .selectExpr("*", f"{per_slot('int(durations[{0}] IS NOT NULL)')} AS timed")
        .selectExpr(
            "*",
            f"coalesce(sum({slot_sum('timed')}) {preceding_window}, 0) AS carried_laps",
            f"coalesce(sum({slot_sum('durations')}) {preceding_window}, 0) AS carried_ms",
        )
        .selectExpr("*", f"explode(sequence(0, {BLOCK_LAPS - 1})) AS slot")
        .filter(f"carried_laps + {slot_sum('timed', 'slot')} = first_lap + slot")
        .selectExpr(
            *DRIVER_RACE_KEYS,
            "int(first_lap + slot) AS lap",
            f"carried_ms + {slot_sum('durations', 'slot')} AS elapsed_ms",
        )
    )
