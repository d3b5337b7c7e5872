"""Latent factor model of drivers and circuits that predicts where a driver is likely to perform well."""

from __future__ import annotations

import logging
from itertools import product

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from samecar.keys import PAIR_KEYS
from samecar.models import scorecard
from samecar.operators.laps import clean_gap_blocks
from samecar.operators.ordered import running_totals
from samecar.operators.pairing import with_reversed_pairs
from samecar.operators.trials import DEFAULT_SEED
from samecar.runtime import materialize, materialize_counted, task_count
from samecar.sources.tables import load_tables

log = logging.getLogger(__name__)

BEST_CIRCUITS = 5
# Hyperparameter grid, with the strongest regularisation and lowest ALS rank first.
PENALTIES = (0.3, 0.15, 0.1, 0.05)
TRAITS = (1, 4)
SWEEPS = 8
# Races are hashed into folds. Fold 0 is the scorecard's test set; the next TUNING_FOLDS are the validation set.
FOLDS = 10
TUNING_FOLDS = 2
LEAST_CELLS_PER_BLOCK = 25_000
MOST_CELLS_PER_BLOCK = 5_000_000

# Gaps are averaged and fitted as asinh(seconds). The transform is invertible and barely changes typical gaps, but
# dampens outliers, so a damaged car that loses a minute per lap does not outweigh a whole career.
_to_scale = "asinh(({}) / 1000)".format
_to_ms = "1000 * sinh({})".format
_ERROR = f"avg(abs(gain_ms - {_to_ms('nanvl(prediction, 0)')}))"


def circuit_affinity_model(
    spark: SparkSession,
    root: str,
    out: str | None = None,
    best: int = BEST_CIRCUITS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Recommend the top `best` circuits, visited or not, for every compared driver using ALS matrix factorisation.

    `predicted_gap_ms` is the predicted deviation of the driver's clean-lap gap to a teammate from the pair's baseline;
    negative favours the driver. `observed_gap_ms` is the mean observed deviation, or null for an unvisited circuit.

    Rank and regularisation are tuned on held-out races, so predictions shrink when circuit effects are weak. The
    error on a separate test set is saved to the `circuit_affinity_scorecard` table, along with the error of always
    predicting the baseline gap. The final recommendations come from a model fitted on all races.
    """
    gaps = materialize(
        _compute_race_gaps(*load_tables(spark, root, "results", "lap_times", "races"))
    )
    # ALS requires 32-bit ids.
    drivers = materialize(
        running_totals(gaps.select("driver_id").distinct(), [], ["driver_id"], user="1")
    )
    circuits = materialize(
        running_totals(
            gaps.select("circuit_id").distinct(), [], ["circuit_id"], item="1"
        )
    )
    # Hold out whole races, because a teammate's gap in the same race would leak the target.
    fold_expr = f"pmod(xxhash64({int(seed)}L, race_id), {FOLDS}) AS fold"
    gaps = materialize(
        gaps.join(drivers, "driver_id")
        .join(circuits, "circuit_id")
        .selectExpr("*", fold_expr)
    )

    train_df = gaps.filter("fold > 0")
    best_params = _tune_hyperparameters(
        train_df.filter(f"fold > {TUNING_FOLDS}"),
        train_df.filter(f"fold <= {TUNING_FOLDS}"),
        seed,
    )
    if model := _fit(*_build_ratings(train_df), *best_params, seed):
        test_predictions = model.transform(
            _with_gain_over_baseline(gaps.filter("fold = 0"), train_df)
        )
        scorecard.report_metrics(
            test_predictions,
            "circuit_affinity",
            "mean absolute error",
            _ERROR,
            "avg(abs(gain_ms))",
            out,
        )

    ratings, rating_count = _build_ratings(gaps)
    if model := _fit(ratings, rating_count, *best_params, seed):
        recommendations = model.recommendForAllUsers(best)
    else:
        recommendations = ratings.selectExpr(
            "user", "array(struct(item, rating)) AS recommendations"
        )
    return (
        recommendations.selectExpr(
            "user", "posexplode(recommendations) AS (place, pick)"
        )
        .selectExpr(
            "user",
            "pick.item",
            "place + 1 AS suit_rank",
            f"-{_to_ms('pick.rating')} AS predicted_gap_ms",
        )
        .join(ratings, ["user", "item"], "left")
        .join(drivers, "user")
        .join(circuits, "item")
        .selectExpr(
            "driver_id",
            "circuit_id",
            "suit_rank",
            "predicted_gap_ms",
            "-gain_ms AS observed_gap_ms",
            "gain_ms IS NOT NULL AS visited",
        )
    )


def _compute_race_gaps(
    results: DataFrame, lap_times: DataFrame, races: DataFrame
) -> DataFrame:
    """Return the mean clean-lap `gap_ms` per race and ordered pair."""
    mean_gaps = (
        clean_gap_blocks(results, lap_times)
        .selectExpr("race_id", *PAIR_KEYS, "explode(array_compact(gaps)) AS lap_gap_ms")
        .groupBy("race_id", *PAIR_KEYS)
        .agg(F.expr("avg(lap_gap_ms) AS gap_ms"), F.expr("count(*) AS laps"))
        .join(
            races.filter("circuit_id IS NOT NULL").select("race_id", "circuit_id"),
            "race_id",
        )
    )
    return with_reversed_pairs(mean_gaps, ["gap_ms"])


def _with_gain_over_baseline(gaps: DataFrame, train_df: DataFrame) -> DataFrame:
    """Add `gain_ms`, the time gained relative to the pair's baseline gap in `train_df`. Higher is better."""
    baselines = train_df.groupBy(*PAIR_KEYS).agg(
        F.expr(f"{_to_ms(_mean_per_lap(_to_scale('gap_ms')))} AS usual_ms")
    )
    return gaps.join(baselines, PAIR_KEYS).selectExpr(
        "*", "usual_ms - gap_ms AS gain_ms"
    )


def _build_ratings(gaps: DataFrame) -> tuple[DataFrame, int]:
    """Materialise the mean `gain_ms` and ALS `rating` per driver and circuit, and return them with the row count."""
    mean_aggs = F.expr(f"{_mean_per_lap('gain_ms')} AS gain_ms"), F.expr(
        f"{_mean_per_lap(_to_scale('gain_ms'))} AS rating"
    )
    return materialize_counted(
        _with_gain_over_baseline(gaps, gaps).groupBy("user", "item").agg(*mean_aggs)
    )


def _mean_per_lap(value: str) -> str:
    return f"sum({value} * laps) / sum(laps)"


def _tune_hyperparameters(
    train_df: DataFrame, validation_df: DataFrame, seed: int
) -> tuple[float, int]:
    """Return the regularisation penalty and ALS rank with the lowest error on `validation_df`."""
    param_grid = list(product(PENALTIES, TRAITS))
    validation_gains, validation_count = materialize_counted(
        _with_gain_over_baseline(validation_df, train_df)
    )
    if not validation_count:
        return param_grid[0]
    ratings_and_count = _build_ratings(train_df)
    best_params = min(
        param_grid,
        key=lambda params: _fit(*ratings_and_count, *params, seed)
        .transform(validation_gains)
        .selectExpr(_ERROR)
        .first()[0],
    )
    log.info("Held-out races favour a penalty of %g and %d traits.", *best_params)
    return best_params


def _fit(
    ratings: DataFrame, rating_count: int, penalty: float, rank: int, seed: int
) -> ALSModel | None:
    num_blocks = task_count(
        ratings.sparkSession, rating_count, LEAST_CELLS_PER_BLOCK, MOST_CELLS_PER_BLOCK
    )
    als = ALS(
        rank=rank,
        maxIter=SWEEPS,
        regParam=penalty,
        numUserBlocks=num_blocks,
        numItemBlocks=num_blocks,
        seed=seed,
    )
    return als.fit(ratings) if rating_count else None
