"""Predict which of two teammates will be faster using pre-race features."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from samecar.keys import PAIR_KEYS, TEAM_KEYS
from samecar.models import scorecard
from samecar.models.ageing import AGE_GAP, SQUARED_AGE_GAP, with_ages
from samecar.operators.deltas import first_entry_pairs
from samecar.plans import inputs
from samecar.runtime import materialize
from samecar.sources.tables import load_tables

PENALTY = 0.01
# Log odds are clipped to keep every probability strictly between 0 and 1.
MOST_LOG_ODDS = 5.0

# Each feature changes sign when the two drivers are swapped, so missing values are imputed as zero.
FEATURES = (
    "if(grid > 0 AND rival_grid > 0, signum(rival_grid - grid), NULL)",
    "if(grid > 0 AND rival_grid > 0, asinh(rival_grid - grid), NULL)",
    "career_log_odds - rival_career_log_odds",
    "ln(1 + career_duels) - ln(1 + rival_career_duels)",
    "pair_log_odds",
    AGE_GAP,
    SQUARED_AGE_GAP,
)


def duel_winner_model(
    spark: SparkSession, root: str, out: str | None = None
) -> DataFrame:
    """Predict the faster teammate in each race of the latest season, using a model trained on earlier seasons.

    The model is a logistic regression on grid positions, ages and both drivers' records in earlier seasons; it uses
    no lap data from the predicted season. Its log loss is saved to the `duel_winner_scorecard` table, along with
    that of a constant 0.5 baseline.

    Returns one row per race, team and pair (lower id first) with the first driver's `won` and `win_probability`.
    """
    results, races, drivers = load_tables(spark, root, "results", "races", "drivers")
    duels = materialize(inputs.load_dated_deltas(spark, root).filter("delta_ms != 0"))
    features_df = materialize(_build_features(duels, results, drivers))
    is_test = F.col("season") == inputs.get_latest_season(races)
    log_odds = sum(
        weight * F.col("features")[i]
        for i, weight in enumerate(_fit(features_df.filter(~is_test)))
    )
    clipped_log_odds = F.greatest(
        F.least(log_odds, F.lit(MOST_LOG_ODDS)), F.lit(-MOST_LOG_ODDS)
    )
    predictions = features_df.filter(is_test).select(
        *TEAM_KEYS,
        *PAIR_KEYS,
        "won",
        (1 / (1 + F.exp(-clipped_log_odds))).alias("win_probability"),
    )
    log_loss = "-avg(ln(if(won, win_probability, 1 - win_probability)))"
    scorecard.report_metrics(
        predictions, "duel_winner", "log loss", log_loss, "ln(2)", out
    )
    return predictions


def _prior_season_stats(
    duels: DataFrame, keys: Sequence[str], prefix: str
) -> DataFrame:
    """Return the duel count and smoothed log odds of winning over all earlier seasons, per `keys` and season."""
    prior_seasons_window = f"OVER (PARTITION BY {', '.join(keys)} ORDER BY season ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    return (
        duels.groupBy(*keys, "season")
        .agg(
            F.expr("count_if(delta_ms < 0) AS wins"),
            F.expr("count_if(delta_ms > 0) AS losses"),
        )
        .selectExpr(
            *keys,
            "season",
            f"coalesce(sum(wins + losses) {prior_seasons_window}, 0) AS {prefix}_duels",
            f"coalesce(ln((sum(wins) {prior_seasons_window} + 2) / (sum(losses) {prior_seasons_window} + 2)), 0) AS {prefix}_log_odds",
        )
    )


def _build_features(
    duels: DataFrame, results: DataFrame, drivers: DataFrame
) -> DataFrame:
    career_stats = _prior_season_stats(duels, ["driver_id"], "career")
    rival_career_stats = career_stats.toDF(
        "rival_id", "season", "rival_career_duels", "rival_career_log_odds"
    )
    features_sql = ", ".join(f"coalesce(double({feature}), 0d)" for feature in FEATURES)
    return (
        with_ages(duels.filter("driver_id < rival_id"), drivers)
        .join(first_entry_pairs(results, ["grid"]), [*TEAM_KEYS, *PAIR_KEYS])
        .join(career_stats, ["driver_id", "season"])
        .join(rival_career_stats, ["rival_id", "season"])
        .join(_prior_season_stats(duels, PAIR_KEYS, "pair"), [*PAIR_KEYS, "season"])
        .selectExpr(
            *TEAM_KEYS,
            *PAIR_KEYS,
            "season",
            "delta_ms < 0 AS won",
            f"array({features_sql}) AS features",
        )
    )


def _fit(train_df: DataFrame) -> list[float]:
    """Return the fitted coefficients, rounded so that they do not depend on task completion order."""
    if train_df.isEmpty():
        return [0.0] * len(FEATURES)
    examples = train_df.select(
        F.expr("double(won) AS label"),
        array_to_vector(F.col("features")).alias("features"),
    )
    model = LogisticRegression(
        family="binomial", fitIntercept=False, regParam=PENALTY
    ).fit(examples)
    return [round(float(weight), 6) for weight in model.coefficients.toArray()]
