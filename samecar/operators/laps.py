"""Filter individual laps and match them between teammates.

Rows of the lap table with the same race, driver and lap are duplicates. Every function here counts such a lap
once, and keeps laps packed in `blocks` until all shuffles are done.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from samecar.keys import LAP_KEYS, PAIR_KEYS, DRIVER_RACE_KEYS
from samecar.operators.blocks import (
    aggregate_lap_blocks,
    per_slot,
    slot_sum,
    explode_lap_blocks,
)
from samecar.operators.deltas import race_pairs

TIMED_LAP_CONDITION = "lap >= 1 AND milliseconds > 0"
# Exclude the first lap because of the standing start.
FLYING_LAP_CONDITION = "lap >= 2 AND milliseconds > 0"
# A flying lap is clean if within this percentage of the driver's race best, which excludes pit stops and cautions.
CLEAN_PERCENT = 107
# A lap, or the whole field, is abnormally slow if it exceeds this multiple of its typical time.
SLOW_RATIO = 1.25

SLOT_DURATION = "max(if(slot = {0}, milliseconds, NULL))"


def is_clean(duration_expr: str) -> str:
    """Return a SQL predicate that checks whether `duration_expr` is within `CLEAN_PERCENT` of `fastest_ms`."""
    return f"100 * {duration_expr} <= {CLEAN_PERCENT} * fastest_ms"


def deduplicate_laps(lap_times: DataFrame) -> DataFrame:
    """Return one row per lap with its `milliseconds`, including laps whose time is null."""
    blocks = aggregate_lap_blocks(
        lap_times,
        DRIVER_RACE_KEYS,
        durations=per_slot(SLOT_DURATION),
        present="bit_or(shiftleft(1, slot))",
    )
    return explode_lap_blocks(blocks, where="bit_get(present, slot) = 1").select(
        *LAP_KEYS, "milliseconds"
    )


def timed_blocks(lap_times: DataFrame) -> DataFrame:
    """Return blocks of timed lap `durations` for each race and driver."""
    return aggregate_lap_blocks(
        lap_times.filter(TIMED_LAP_CONDITION),
        DRIVER_RACE_KEYS,
        durations=per_slot(SLOT_DURATION),
    )


def flying_blocks(lap_times: DataFrame) -> DataFrame:
    """Return blocks of flying lap `durations` for each race and driver, with their minimum as `fastest_ms`."""
    return timed_blocks(lap_times.filter(FLYING_LAP_CONDITION)).selectExpr(
        "*",
        "min(array_min(durations)) OVER (PARTITION BY race_id, driver_id) AS fastest_ms",
    )


def flying_laps(blocks: DataFrame) -> DataFrame:
    """Explode `flying_blocks` into one row per lap, with a `clean` flag."""
    return explode_lap_blocks(blocks).selectExpr(
        "*", f"{is_clean('milliseconds')} AS clean"
    )


def key_by_pair(df: DataFrame, pairs: DataFrame, time_col: str) -> DataFrame:
    """Join `df` to teammate `pairs` on race and driver, ordering each pair so that `driver_id` is the lower id.

    `time_col` becomes `driver_ms` or `rival_ms` accordingly. Grouping the result matches teammates without a
    self-join, in both batch and streaming queries.
    """
    return df.join(pairs, DRIVER_RACE_KEYS).selectExpr(
        f"* EXCEPT (driver_id, rival_id, {time_col})",
        "least(driver_id, rival_id) AS driver_id",
        "greatest(driver_id, rival_id) AS rival_id",
        f"if(driver_id < rival_id, {time_col}, NULL) AS driver_ms",
        f"if(driver_id > rival_id, {time_col}, NULL) AS rival_ms",
    )


def gap_blocks(results: DataFrame, blocks: DataFrame) -> DataFrame:
    """Return blocks of lap `gaps` per race and teammate pair. A slot is null unless both drivers have a time."""
    return (
        key_by_pair(blocks, race_pairs(results), "durations")
        .groupBy("race_id", *PAIR_KEYS, "first_lap")
        .agg(
            F.expr("any_value(driver_ms, true) AS driver_ms"),
            F.expr("any_value(rival_ms, true) AS rival_ms"),
        )
        .selectExpr(
            "race_id",
            *PAIR_KEYS,
            "first_lap",
            f"{per_slot('driver_ms[{0}] - rival_ms[{0}]')} AS gaps",
        )
    )


def clean_gap_blocks(results: DataFrame, lap_times: DataFrame) -> DataFrame:
    """Return the `gap_blocks` of the laps that were clean for both teammates."""
    clean_durations = F.expr(
        per_slot(f"if({is_clean('durations[{0}]')}, durations[{{0}}], NULL)")
    )
    return gap_blocks(
        results, flying_blocks(lap_times).withColumn("durations", clean_durations)
    )


def running_lap_gaps(gaps: DataFrame) -> DataFrame:
    """Explode `gap_blocks` into one row per shared lap, with `lap_gap_ms` and its cumulative sum, `running_gap_ms`."""
    running_window = (
        "OVER (PARTITION BY race_id, driver_id, rival_id ORDER BY first_lap)"
    )
    return (
        gaps.selectExpr("*", f"{slot_sum('gaps')} AS block_ms")
        .selectExpr("*", f"sum(block_ms) {running_window} - block_ms AS carried_ms")
        .selectExpr("*", "posexplode(gaps) AS (slot, lap_gap_ms)")
        .filter("lap_gap_ms IS NOT NULL")
        .selectExpr(
            "race_id",
            *PAIR_KEYS,
            "int(first_lap + slot) AS lap",
            "lap_gap_ms",
            f"carried_ms + {slot_sum('gaps', 'slot')} AS running_gap_ms",
        )
    )
