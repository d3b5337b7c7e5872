"""Predict lap times from a driver's earlier laps in the race, to detect or impute anomalous laps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from samecar.keys import LAP_KEYS, DRIVER_RACE_KEYS
from samecar.models import scorecard
from samecar.operators.blocks import BLOCK_LAPS, aggregate_lap_blocks, per_slot
from samecar.operators.laps import TIMED_LAP_CONDITION, timed_blocks
from samecar.plans import inputs
from samecar.runtime import materialize
from samecar.sources.tables import load_tables

# Log ratios are quantised to integer steps, so 64-bit durations yield fewer than 500,000 distinct values.
RATIO_STEPS = 5_000
# Situations with fewer examples than this back off to a coarser grouping with fewer features.
FEWEST_EXAMPLES = 20


def _loss_class(duration: str) -> str:
    """Return SQL that bins the gap from `duration` to the driver's best so far: 0 up to 3%, +1 per doubling, max 5."""
    return f"int(least(ceil(log2(greatest(({duration} / best_ms - 1) / 0.03d, 1))), 5))"


# Binned features known before a lap, most predictive first: at most 6 * 6 * 6 combinations (situations).
SITUATION = {
    "field_loss": _loss_class("field_previous_ms"),
    "own_loss": _loss_class("previous_ms"),
    "stage": "least(lap, 7)",
}
# Situation keys for each backoff level, using the first zero, one, two and three features.
_SITUATIONS = "array(array(), array(field_loss), array(field_loss, own_loss), array(field_loss, own_loss, stage))"


def expected_lap_model(
    spark: SparkSession, root: str, out: str | None = None
) -> DataFrame:
    """Predict each lap of the latest season from the preceding laps, using a model trained on earlier seasons.

    The model is the median ratio of lap time to the driver's best so far, per situation: the race stage, and how
    slow the previous lap was for the driver and for the fastest car in the field. This distinguishes a completed
    pit stop from an ongoing caution. Medians minimise the absolute error and are robust to race stoppages.

    Saves that error to the `expected_lap_scorecard` table, along with a baseline that repeats the previous lap.
    Returns `actual_ms`, `previous_ms` and `predicted_ms` for every timed lap that follows a timed lap.
    """
    lap_times, races = load_tables(spark, root, "lap_times", "races")
    blocks = materialize(
        _blocks_with_context(lap_times).join(
            races.select("race_id", "season"), "race_id"
        )
    )
    is_test = F.col("season") == inputs.get_latest_season(races)
    scored_df = _with_ratio(
        _build_features(blocks.filter(is_test)),
        materialize(_fit_median_ratios(_build_features(blocks.filter(~is_test)))),
    )
    predictions = materialize(
        scored_df.selectExpr(
            *LAP_KEYS, "actual_ms", "previous_ms", "best_ms * ratio AS predicted_ms"
        )
    )
    model_mae, baseline_mae = (
        f"avg(abs({column} - actual_ms))" for column in ("predicted_ms", "previous_ms")
    )
    scorecard.report_metrics(
        predictions, "expected_lap", "mean absolute error", model_mae, baseline_mae, out
    )
    return predictions


def _blocks_with_context(lap_times: DataFrame) -> DataFrame:
    """Add the driver's best and last lap times before each block, and the field's best previous-lap time per slot."""
    driver_race_window = "PARTITION BY race_id, driver_id ORDER BY first_lap"
    is_contiguous = (
        f"lag(first_lap) OVER ({driver_race_window}) = first_lap - {BLOCK_LAPS}"
    )
    shifted_laps = lap_times.filter(TIMED_LAP_CONDITION).selectExpr(
        "race_id", "lap + 1L AS lap", "milliseconds"
    )
    field_best_times = aggregate_lap_blocks(
        shifted_laps,
        ["race_id"],
        field_previous=per_slot("min(if(slot = {0}, milliseconds, NULL))"),
    )
    return (
        timed_blocks(lap_times)
        .selectExpr(
            "*",
            f"min(array_min(durations)) OVER ({driver_race_window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS best_before",
            f"if({is_contiguous}, lag(durations[{BLOCK_LAPS - 1}]) OVER ({driver_race_window}), NULL) AS last_before",
        )
        .join(field_best_times, ["race_id", "first_lap"])
    )


def _build_features(blocks: DataFrame) -> DataFrame:
    """Build features for each lap using only earlier laps of the same race."""
    return (
        blocks.selectExpr("*", "posexplode(durations) AS (slot, actual_ms)")
        .selectExpr(
            *DRIVER_RACE_KEYS,
            "int(first_lap + slot) AS lap",
            "actual_ms",
            "if(slot = 0, last_before, get(durations, slot - 1)) AS previous_ms",
            "least(best_before, array_min(slice(durations, 1, slot))) AS best_ms",
            "field_previous[slot] AS field_previous_ms",
        )
        .filter("actual_ms IS NOT NULL AND previous_ms IS NOT NULL")
        .selectExpr("*", *(f"{sql} AS {name}" for name, sql in SITUATION.items()))
    )


def _fit_median_ratios(features_df: DataFrame) -> DataFrame:
    """Return the median `ratio` per situation at every backoff level, including the global median."""
    return (
        features_df.groupBy(
            *SITUATION,
            F.expr(f"bigint(rint({RATIO_STEPS} * ln(actual_ms / best_ms))) AS steps"),
        )
        .agg(F.expr("count(*) AS examples"))
        .selectExpr(
            f"posexplode({_SITUATIONS}) AS (classes, situation)", "steps", "examples"
        )
        .groupBy("classes", "situation")
        .agg(
            F.expr(f"exp(percentile(steps, 0.5, examples) / {RATIO_STEPS}) AS ratio"),
            F.expr("sum(examples) AS seen"),
        )
        .filter(f"seen >= {FEWEST_EXAMPLES} OR classes = 0")
        .select("situation", "ratio")
    )


def _with_ratio(features_df: DataFrame, ratios: DataFrame) -> DataFrame:
    """Add the `ratio` of each row's most specific matching situation, defaulting to 1 if none matches."""
    features_df = features_df.withColumn("ratio", F.lit(1.0))
    for level in range(len(SITUATION) + 1):
        features_df = (
            features_df.withColumn("situation", F.expr(f"{_SITUATIONS}[{level}]"))
            .join(F.broadcast(ratios.toDF("situation", "learnt")), "situation", "left")
            .selectExpr("* EXCEPT (ratio, learnt)", "coalesce(learnt, ratio) AS ratio")
        )
    return features_df
