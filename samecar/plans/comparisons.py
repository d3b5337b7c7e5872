"""Compare named drivers, directly and through paths in the teammate graph.

The `pair_requests` table holds the requests: `from_ref`, `to_ref` and `additional_depth`, the number of extra
hops allowed beyond the shortest path. See `operators.chains` for which paths are included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from samecar.functions.numbers import gap_sign
from samecar.keys import PAIR_KEYS, PATH_QUERY_KEYS
from samecar.operators import deltas, sweep
from samecar.operators.chains import (
    DEFAULT_DEPTH,
    compare_pairs,
    list_chains,
    with_weight_shares,
)
from samecar.operators.components import driver_networks, filter_connected_pairs
from samecar.operators.corridors import step_shares
from samecar.operators.lookup import resolve_requests
from samecar.plans import inputs
from samecar.runtime import create_literal_df, materialize
from samecar.sources.edges import load_edges
from samecar.sources.tables import load_table

PATH_IDS = "array_join(path, ',') AS path_ids"


def direct_deltas(spark: SparkSession, root: str) -> DataFrame:
    """Look up the direct delta for each request, using only races in which the drivers were teammates.

    Returns one row per request with `from_id`, `to_id`, their shared `laps` and `delta_per_lap`. The last two
    are null if the pair has no edge.
    """
    edges = inputs.edges(spark, root, read_once=True)
    return (
        inputs.requests(spark, root)
        .join(
            edges.withColumnsRenamed({"driver_id": "from_id", "rival_id": "to_id"}),
            ["from_id", "to_id"],
            "left",
        )
        .select("request_id", "from_id", "to_id", "laps", "delta_per_lap")
    )


def compare_named_drivers(spark: SparkSession, root: str) -> DataFrame:
    """Estimate the per-lap delta that each requested pair of drivers would have in the same car.

    Searches the edge table for paths between the drivers and averages the path deltas, weighting each path by
    its bottleneck: the minimum lap count among its edges.

    Returns one row per request with `from_id`, `to_id`, `delta` and `outcome`. The outcome is 'compared' or a
    failure reason: 'unknown_driver', 'no_teammates' or 'not_connected'.
    """
    requests = inputs.requests(spark, root)
    return compute_request_deltas(inputs.edges(spark, root), requests)


def compare_two(
    spark: SparkSession,
    root: str,
    from_ref: str,
    to_ref: str,
    depth: int = DEFAULT_DEPTH,
) -> DataFrame:
    """Compare two drivers by name, using the existing edge table under `root`.

    Returns one row with the same schema as `compare_named_drivers`.
    """
    request_row = {
        "request_id": 1,
        "from_ref": from_ref,
        "to_ref": to_ref,
        "additional_depth": depth,
    }
    requests = create_literal_df(
        spark,
        [request_row],
        "request_id long, from_ref string, to_ref string, additional_depth int",
    )
    return compute_request_deltas(
        load_edges(spark, root),
        resolve_requests(requests, load_table(spark, root, "drivers")),
    )


def compute_request_deltas(edges: DataFrame, requests: DataFrame) -> DataFrame:
    """Compute `delta` for each resolved request, with an `outcome` that explains any null result."""
    networks = driver_networks(edges)
    outcome_expr = """CASE WHEN from_id IS NULL OR to_id IS NULL THEN 'unknown_driver'
                      WHEN from_network IS NULL OR to_network IS NULL THEN 'no_teammates'
                      WHEN from_network != to_network THEN 'not_connected'
                      ELSE 'compared' END AS outcome"""
    classified_requests = materialize(
        requests.join(networks.toDF("from_id", "from_network"), "from_id", "left")
        .join(networks.toDF("to_id", "to_network"), "to_id", "left")
        .selectExpr("request_id", *PATH_QUERY_KEYS, outcome_expr)
    )
    pair_deltas = compare_pairs(
        edges, classified_requests.filter("outcome = 'compared'")
    )
    return classified_requests.join(pair_deltas, PATH_QUERY_KEYS, "left").select(
        "request_id", "from_id", "to_id", "outcome", "delta"
    )


def teammate_paths(spark: SparkSession, root: str) -> DataFrame:
    """List the teammate paths used to compare each requested pair of drivers.

    Returns one row per request and path with `path_ids` (comma-separated driver ids, excluding the source) and
    `hops`. Requests with no path are omitted.
    """
    edges = inputs.edges(spark, root)
    requests = inputs.requests(spark, root)
    paths = list_chains(edges, filter_connected_pairs(edges, requests))
    return requests.join(paths, PATH_QUERY_KEYS).selectExpr(
        "request_id", PATH_IDS, "hops"
    )


def score_paths(spark: SparkSession, root: str) -> DataFrame:
    """Compute each path's contribution to the estimates from `compare_named_drivers`.

    Returns one row per request and path with `path_ids`, `path_delta`, `bottleneck_laps` and the resulting
    `weight_share`. The sum of the path deltas, weighted by share, equals the request's delta.
    """
    edges = inputs.edges(spark, root)
    requests = inputs.requests(spark, root)
    paths = with_weight_shares(
        list_chains(edges, filter_connected_pairs(edges, requests))
    )
    return requests.join(paths, PATH_QUERY_KEYS).selectExpr(
        "request_id", PATH_IDS, "path_delta", "bottleneck_laps", "weight_share"
    )


def comparison_error_bars(spark: SparkSession, root: str) -> DataFrame:
    """Estimate standard errors for `compare_named_drivers` from the race-to-race variance of each edge.

    An edge's influence is the net share of path weight that traverses it, so an edge shared by many paths is
    still counted once. A single-race edge has no variance estimate, so its full delta is used as its error.
    Variance requires race-level deltas, so this job always recomputes the edges from lap data.

    Returns one row per request for two distinct, connected drivers with `delta`, `standard_error`, `pairings`
    (the number of edges used) and `one_off_pairings` (how many of those come from a single race).
    """
    requests = inputs.requests(spark, root).filter("from_id != to_id")
    edges = materialize(deltas.edges_with_errors(inputs.load_race_deltas(spark, root)))
    error_bars = (
        step_shares(edges, filter_connected_pairs(edges, requests))
        .selectExpr(
            "*",
            "least(node, next_node) AS driver_id",
            "greatest(node, next_node) AS rival_id",
        )
        .groupBy(*PATH_QUERY_KEYS, *PAIR_KEYS)
        .agg(F.expr("sum(if(node < next_node, share, -share)) AS influence"))
        .join(edges, PAIR_KEYS)
        .groupBy(*PATH_QUERY_KEYS)
        .agg(
            F.expr("sum(influence * delta_per_lap) AS delta"),
            F.expr(
                "sqrt(sum(pow(influence * coalesce(standard_error, delta_per_lap), 2))) AS standard_error"
            ),
            F.expr("count(*) AS pairings"),
            F.expr("count_if(standard_error IS NULL) AS one_off_pairings"),
        )
    )
    return requests.join(error_bars, PATH_QUERY_KEYS).drop(*PATH_QUERY_KEYS)


def comparison_history(spark: SparkSession, root: str) -> DataFrame:
    """Recompute each comparison as of the end of every season to show how stable the estimate is.

    All season snapshots of the graph are searched in one batch.

    Returns `delta` and `shortest_hops` per request and season, starting when the drivers are first connected.
    """
    edges = materialize(
        _build_cumulative_season_edges(
            inputs.load_dated_deltas(spark, root), load_table(spark, root, "races")
        )
    )
    driver_seasons = edges.selectExpr("season", "driver_id AS from_id").distinct()
    season_requests = inputs.requests(spark, root).join(driver_seasons, "from_id")
    requests = materialize(
        filter_connected_pairs(edges, season_requests, by=["season"])
    )
    return requests.join(
        compare_pairs(edges, requests, by=["season"]), ["season", *PATH_QUERY_KEYS]
    ).select("request_id", "season", "delta", "shortest_hops")


def _build_cumulative_season_edges(
    dated_deltas: DataFrame, races: DataFrame
) -> DataFrame:
    """Build one edge table snapshot per season, aggregating that season and all earlier ones."""
    seasons = races.agg(F.collect_set("season")).scalar()
    exploded_totals = (
        deltas.pooled(
            dated_deltas.withColumnRenamed("season", "raced_in"),
            ["raced_in", *PAIR_KEYS],
        )
        .withColumn("seasons", seasons)
        .selectExpr("*", "explode(seasons) AS season")
        .filter("season >= raced_in")
    )
    return deltas.per_lap(deltas.pooled(exploded_totals, ["season", *PAIR_KEYS]))


def new_pairing_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Backtest path-based estimates on drivers who first became teammates in the latest season.

    Predicts each pair's delta from earlier seasons' edges and compares it with the observed delta.

    Returns one row per ordered pair with `laps`, `actual_delta`, `predicted_delta` and `right_sign`. The last
    two are null if no path connected the drivers in earlier seasons.
    """
    latest_season = inputs.get_latest_season(load_table(spark, root, "races"))
    dated_deltas = inputs.load_dated_deltas(spark, root).withColumn(
        "is_new", F.col("season") == latest_season
    )
    edges = materialize(
        deltas.per_lap(deltas.pooled(dated_deltas, ["is_new", *PAIR_KEYS]))
    )
    prior_edges = edges.filter("NOT is_new")
    new_pairs = (
        edges.filter("is_new")
        .join(prior_edges.select(*PAIR_KEYS), PAIR_KEYS, "left_anti")
        .selectExpr(
            "*",
            "driver_id AS from_id",
            "rival_id AS to_id",
            f"{DEFAULT_DEPTH} AS depth",
        )
    )
    return new_pairs.join(
        compare_pairs(prior_edges, filter_connected_pairs(prior_edges, new_pairs)),
        PATH_QUERY_KEYS,
        "left",
    ).select(
        *PAIR_KEYS,
        "laps",
        F.col("delta_per_lap").alias("actual_delta"),
        F.col("delta").alias("predicted_delta"),
        (gap_sign("delta_per_lap") == gap_sign("delta")).alias("right_sign"),
    )


def benchmark_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Put each connected component on a common scale, using its highest-degree driver as the benchmark.

    Returns one row per driver in the graph with `benchmark_id`, `hops` from the benchmark and `delta`. The delta
    is benchmark minus driver, so here a positive value means the driver is faster.
    """
    edges = inputs.edges(spark, root)
    return sweep.compare_from_origins(
        edges, sweep.find_highest_degree_drivers(edges)
    ).selectExpr("driver_id", "origin AS benchmark_id", "hops", "delta")
