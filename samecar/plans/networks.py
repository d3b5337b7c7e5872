"""Jobs that analyse the connectivity and structure of the teammate graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from samecar.functions.numbers import GAP_DECIMALS
from samecar.keys import PAIR_KEYS
from samecar.operators import structure
from samecar.operators.communities import modularity_communities
from samecar.operators.components import driver_networks
from samecar.operators.triangles import shared_teammates
from samecar.plans import inputs
from samecar.runtime import materialize
from samecar.sources.tables import load_table


def teammate_graph(spark: SparkSession, root: str) -> DataFrame:
    """Export the teammate graph as an adjacency list.

    Returns one row per driver in `drivers` or the edges, with `driver_ref`, `teammate_count`, `shared_laps` and
    `teammates` (a comma-separated string of `rival_id:laps` items in ascending id order).
    """
    sorted_edges_sql = "sort_array(collect_list(struct(rival_id, laps)))"
    list_sql = f"array_join(transform({sorted_edges_sql}, edge -> edge.rival_id || ':' || edge.laps), ',')"
    neighbours = (
        inputs.edges(spark, root, read_once=True)
        .groupBy("driver_id")
        .agg(
            F.expr("count(*) AS teammate_count"),
            F.expr("sum(laps) AS shared_laps"),
            F.expr(f"{list_sql} AS teammates"),
        )
    )
    driver_refs = load_table(spark, root, "drivers").select("driver_id", "driver_ref")
    return driver_refs.join(neighbours, "driver_id", "full").fillna(
        {"teammate_count": 0, "shared_laps": 0, "teammates": ""}
    )


def teammate_networks(spark: SparkSession, root: str) -> DataFrame:
    """Find the connected components of the teammate graph. Drivers are only comparable within a component.

    Returns one row per driver in `results`, with `network_id` (the component's lowest driver id), `network_size`
    (its driver count) and `network_pairs` (its pair count). A driver with no edges forms a singleton component.
    """
    edges = inputs.edges(spark, root)
    members = (
        load_table(spark, root, "results")
        .selectExpr("driver_id", "0 AS pairs")
        .union(
            edges.filter("driver_id < rival_id").selectExpr("driver_id", "1 AS pairs")
        )
        .groupBy("driver_id")
        .agg(F.expr("sum(pairs) AS pairs"))
        .join(driver_networks(edges), "driver_id", "left")
        .withColumn("network", F.coalesce("network", "driver_id"))
    )
    network_stats = members.groupBy("network").agg(
        F.expr("min(driver_id) AS network_id"),
        F.expr("count(*) AS network_size"),
        F.expr("sum(pairs) AS network_pairs"),
    )
    return members.join(network_stats, "network").drop("network", "pairs")


def shared_teammate_check(spark: SparkSession, root: str) -> DataFrame:
    """Cross-check each edge against an indirect estimate from the teammates its two drivers have in common.

    Returns one row per edge (lower id first) with a common teammate: the `shared_teammates` count, `direct_laps`,
    `direct_delta`, the `indirect_laps` and `indirect_delta` via those teammates, and `disagrees` (true if the two
    deltas have opposite signs).
    """
    return (
        shared_teammates(inputs.edges(spark, root))
        .groupBy(
            *PAIR_KEYS,
            F.col("laps").alias("direct_laps"),
            F.col("delta_per_lap").alias("direct_delta"),
        )
        .agg(
            F.expr("count(*) AS shared_teammates"),
            F.expr("sum(third_laps) AS indirect_laps"),
            F.expr(
                f"round(sum(third_delta * third_laps) / sum(third_laps), {GAP_DECIMALS}) AS indirect_delta"
            ),
        )
        .selectExpr(
            "*", "signum(direct_delta) * signum(indirect_delta) < 0 AS disagrees"
        )
    )


def strongest_chains(spark: SparkSession, root: str) -> DataFrame:
    """Find the widest path of any length for each request, as an upper bound on the laps supporting a chain.

    Returns one row per request for two distinct, connected drivers, with `best_bottleneck_laps` (the smallest edge
    lap count on the widest path) and `direct_laps` (the lap count of their direct edge, if any).
    """
    edges = inputs.edges(spark, root)
    requests = inputs.requests(spark, root)
    join_keys = ["from_id", "to_id"]
    direct_edges = edges.selectExpr(
        "driver_id AS from_id", "rival_id AS to_id", "laps AS direct_laps"
    )
    return (
        requests.join(
            structure.find_widest_chains(edges, requests.select(*join_keys).distinct()),
            join_keys,
        )
        .join(direct_edges, join_keys, "left")
        .select("request_id", *join_keys, "best_bottleneck_laps", "direct_laps")
    )


def critical_links(spark: SparkSession, root: str) -> DataFrame:
    """Find the bridges in the teammate graph. An error in a bridge biases every comparison across it.

    Returns one row per edge (lower id first) whose removal would disconnect its drivers, with `laps` and the
    number of drivers on each side, `driver_side` and `rival_side`.
    """
    return structure.find_bridges(inputs.edges(spark, root))


def teammate_communities(
    spark: SparkSession, root: str, resolution: float = 1.0
) -> DataFrame:
    """Detect communities in the teammate graph, such as eras and series, to use as candidate cohorts.

    A higher `resolution` produces smaller communities.

    Returns one row per driver with an edge: `community_id` (the community's lowest driver id), `community_size`,
    `inside_share` (the fraction of the driver's compared laps run against other members) and
    `community_inside_share` (the same fraction for the whole community).
    """
    edges = inputs.edges(spark, root)
    members = materialize(modularity_communities(edges, resolution))
    driver_stats = (
        edges.join(members, "driver_id")
        .join(members.toDF("rival_id", "rival_leader"), "rival_id")
        .groupBy("driver_id", "leader")
        .agg(
            F.expr("sum(laps) AS laps"),
            F.expr("sum(if(leader = rival_leader, laps, 0)) AS inside"),
        )
    )
    community_stats = driver_stats.groupBy("leader").agg(
        F.expr("min(driver_id) AS community_id"),
        F.expr("count(*) AS community_size"),
        F.expr("sum(inside) / sum(laps) AS community_inside_share"),
    )
    return driver_stats.join(community_stats, "leader").selectExpr(
        "driver_id",
        "community_id",
        "community_size",
        "inside / laps AS inside_share",
        "community_inside_share",
    )
