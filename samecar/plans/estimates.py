"""Bounded-memory summary statistics using sketches and bootstrap resampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from samecar.keys import DRIVER_RACE_KEYS
from samecar.operators import bootstrap, structure
from samecar.operators.blocks import explode_lap_blocks
from samecar.operators.laps import timed_blocks
from samecar.operators.trials import DEFAULT_SEED
from samecar.plans import inputs
from samecar.sources.tables import load_table

LAP_PERCENTILES = (10, 50, 90, 99)
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000
# 2 ** 14 HyperLogLog registers give a standard error of 0.8%.
DRIVER_SKETCH_BITS = 14
REACH_HOPS = 6
VENUE = ["circuit_id", "season"]


def _load_race_venues(spark: SparkSession, root: str) -> DataFrame:
    return (
        load_table(spark, root, "races")
        .filter("circuit_id IS NOT NULL")
        .select("race_id", *VENUE)
    )


def approx_lap_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Compute approximate lap time percentiles per circuit and season, as a basis for outlier thresholds.

    Returns exact values for `laps` (the timed lap count) and `fastest_ms`, plus the percentiles `p10_ms`,
    `p50_ms`, `p90_ms` and `p99_ms`, which have a relative rank error of at most 0.1%.
    """
    fractions = [percent / 100 for percent in LAP_PERCENTILES]
    blocks = timed_blocks(load_table(spark, root, "lap_times")).join(
        _load_race_venues(spark, root), "race_id"
    )
    return (
        explode_lap_blocks(blocks)
        .groupBy(*VENUE)
        .agg(
            F.expr("count(*) AS laps"),
            F.expr("min(milliseconds) AS fastest_ms"),
            F.percentile_approx("milliseconds", fractions, QUANTILE_ACCURACY).alias(
                "quantiles"
            ),
        )
        .selectExpr(
            "* EXCEPT (quantiles)",
            *(f"quantiles[{i}] AS p{p}_ms" for i, p in enumerate(LAP_PERCENTILES)),
        )
    )


def approx_timed_drivers(spark: SparkSession, root: str) -> DataFrame:
    """Estimate the number of distinct drivers covered by each circuit's timing data.

    Returns one row per circuit and season with an exact `lap_rows` count and two distinct counts accurate to
    about 1%: `season_drivers` and the cumulative `drivers_to_date`.
    """
    # An unmerged sketch's estimate depends on insertion order. Union it with itself to make it deterministic.
    estimate_expr = "hll_sketch_estimate(hll_union({0}, {0}))".format
    return (
        load_table(spark, root, "lap_times")
        .filter("milliseconds > 0")
        .groupBy(*DRIVER_RACE_KEYS)
        .agg(F.expr("count(*) AS lap_rows"))
        .join(_load_race_venues(spark, root), "race_id")
        .groupBy(*VENUE)
        .agg(
            F.expr("sum(lap_rows) AS lap_rows"),
            F.expr(f"hll_sketch_agg(driver_id, {DRIVER_SKETCH_BITS}) AS seen"),
        )
        .selectExpr(
            "*",
            "hll_union_agg(seen) OVER (PARTITION BY circuit_id ORDER BY season) AS seen_to_date",
        )
        .selectExpr(
            *VENUE,
            "lap_rows",
            f"{estimate_expr('seen')} AS season_drivers",
            f"{estimate_expr('seen_to_date')} AS drivers_to_date",
        )
    )


def approx_teammate_reach(
    spark: SparkSession, root: str, most_hops: int = REACH_HOPS
) -> DataFrame:
    """Estimate each driver's centrality. Comparisons with peripheral drivers rely on long, less reliable paths.

    Returns one row per driver and `max_hops` (1 to `most_hops`) with an exact `teammates` count and `reach`,
    the approximate number of other drivers within that many hops.
    """
    return structure.approximate_reach(inputs.edges(spark, root), most_hops)


def bootstrap_edge_intervals(
    spark: SparkSession,
    root: str,
    resamples: int = bootstrap.EDGE_RESAMPLES,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Bootstrap a confidence interval for each edge, since race stoppages rule out assuming normal deltas.

    Each resample draws from the pair's races with replacement, keeping the original sample size.

    Returns one row per pair (lower id first) with the number of `comparisons`, `delta_per_lap`, and the 5th and
    95th percentiles of the resamples as `low_delta` and `high_delta`.
    """
    return bootstrap.edge_intervals(
        inputs.load_race_deltas(spark, root), resamples, seed
    )
