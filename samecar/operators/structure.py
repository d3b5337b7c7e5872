"""Structural analysis of the teammate network: bottlenecks, bridges and neighbourhood sizes.

Every function reads `edges` several times, so it should be materialized.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from samecar.keys import PAIR_KEYS
from samecar.operators.components import connected_components, contract_links
from samecar.operators.sweep import find_highest_degree_drivers, find_shortest_chains
from samecar.operators.walks import HopTable
from samecar.runtime import materialize, materialize_counted

# 2 ** 12 registers give a standard error of 1.6%; small sets are counted almost exactly.
REACH_SKETCH_BITS = 12


def find_widest_chains(edges: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return `best_bottleneck_laps` per connected pair: the maximum over all chains of the weakest edge's laps.

    Uses Boruvka contraction: every group of drivers merges along its heaviest outgoing edge, which at least
    halves the number of groups. That edge is an upper bound on the bottleneck of any chain leaving the group, and
    the lowest such bound seen before a pair's endpoints merge is tight (King, "A simpler minimum spanning tree
    verification algorithm", 1997). Pairs are contracted together with the links, so no per-pair search is needed.
    """
    links = edges.filter("driver_id < rival_id").selectExpr(
        "driver_id AS a", "rival_id AS b", "laps"
    )
    query_pairs = pairs.filter("from_id != to_id").selectExpr(
        "from_id AS a", "to_id AS b", "from_id", "to_id"
    )
    state = links.unionByName(query_pairs, allowMissingColumns=True)
    results = []
    pending_count = 1
    while pending_count:
        heaviest_edges = materialize(
            state.filter("from_id IS NULL")
            .selectExpr("stack(2, a, b, b, a) AS (a, b)", "laps")
            .groupBy("a")
            .agg(F.expr("max_by(b, laps) AS b"), F.expr("max(laps) AS laps"))
        )
        # A group with no outgoing edge is an entire component, so these joins also drop disconnected pairs.
        bounded = (
            state.join(heaviest_edges.selectExpr("a", "laps AS a_laps"), "a")
            .join(heaviest_edges.selectExpr("a AS b", "laps AS b_laps"), "b")
            .selectExpr(
                "a", "b", "least(laps, a_laps, b_laps) AS laps", "from_id", "to_id"
            )
        )
        contracted = (
            contract_links(bounded, connected_components(heaviest_edges))
            .groupBy(
                F.expr("least(a, b) AS a"),
                F.expr("greatest(a, b) AS b"),
                "from_id",
                "to_id",
            )
            .agg(F.expr("max(laps) AS laps"))
        )
        state, pending_count = materialize_counted(
            contracted, "from_id IS NOT NULL AND a != b"
        )
        results.append(state.filter("from_id IS NOT NULL AND a = b"))
        state = state.filter("a != b")
    return reduce(DataFrame.union, results).selectExpr(
        "from_id", "to_id", "laps AS best_bottleneck_laps"
    )


def find_bridges(edges: DataFrame) -> DataFrame:
    """Return the edges whose removal disconnects a network, with the number of drivers on each side.

    Only a spanning tree edge can be a bridge, and it is one unless another edge leaves the subtree
    below it. An edge leaves a subtree exactly when the subtree's root is on the ancestor path of one of its
    endpoints but not both.
    """
    tree = _build_spanning_forest(edges)
    ancestor_paths = tree.selectExpr("node AS driver_id", "line")
    subtree_sizes = (
        tree.select(F.expr("explode(line) AS node"))
        .groupBy("node")
        .agg(F.expr("count(*) AS below"))
    )
    bypassed_nodes = (
        edges.filter("driver_id < rival_id")
        .join(ancestor_paths, "driver_id")
        .join(
            ancestor_paths.selectExpr("driver_id AS rival_id", "line AS rival_line"),
            "rival_id",
        )
        .filter(
            "get(line, 1) IS DISTINCT FROM rival_id AND get(rival_line, 1) IS DISTINCT FROM driver_id"
        )
        .selectExpr(
            "explode(concat(array_except(line, rival_line), array_except(rival_line, line))) AS node"
        )
        .distinct()
    )
    return (
        tree.filter("size(line) > 1")
        .selectExpr("node", "get(line, 1) AS parent", "origin")
        .join(bypassed_nodes, "node", "left_anti")
        .join(subtree_sizes, "node")
        .join(
            subtree_sizes.selectExpr("node AS origin", "below AS network_size"),
            "origin",
        )
        .selectExpr(
            "least(node, parent) AS driver_id",
            "greatest(node, parent) AS rival_id",
            "if(node < parent, below, network_size - below) AS driver_side",
            "if(node < parent, network_size - below, below) AS rival_side",
        )
        .join(edges, PAIR_KEYS)
        .select(*PAIR_KEYS, "laps", "driver_side", "rival_side")
    )


def _build_spanning_forest(edges: DataFrame) -> DataFrame:
    """Return a shallow BFS tree per network: each `node` with `line`, the path from itself to the root, `origin`."""
    levels = (
        find_shortest_chains(HopTable(edges), find_highest_degree_drivers(edges))
        .select("origin", "node", "hops")
        .distinct()
    )
    parents = (
        edges.join(levels.selectExpr("node AS rival_id", "origin", "hops"), "rival_id")
        .groupBy("origin", F.col("driver_id").alias("node"))
        .agg(F.expr("min_by(rival_id, hops) AS parent"))
    )
    is_incomplete = "element_at(line, -1) != origin"
    tree, incomplete_count = materialize_counted(
        parents.selectExpr(
            "origin",
            "node",
            "if(node = origin, array(node), array(node, parent)) AS line",
        ),
        is_incomplete,
    )
    while incomplete_count:
        doubled_paths = (
            tree.selectExpr("*", "element_at(line, -1) AS top")
            .join(
                tree.selectExpr("node AS top", "slice(line, 2, size(line)) AS above"),
                "top",
            )
            .selectExpr("origin", "node", "concat(line, above) AS line")
        )
        tree, incomplete_count = materialize_counted(doubled_paths, is_incomplete)
    return tree


def approximate_reach(edges: DataFrame, max_hops: int) -> DataFrame:
    """Return (`driver_id`, `max_hops`, `teammates`, `reach`), estimating how many other drivers are within `max_hops`.

    Each driver has a fixed-size HyperLogLog sketch of their neighbourhood, merged with their teammates' sketches
    once per hop (Boldi, Rosa and Vigna, "HyperANF", 2011), so neighbourhoods are never enumerated.
    """
    sketches = materialize(
        edges.selectExpr("driver_id", "explode(array(driver_id, rival_id)) AS seen")
        .groupBy("driver_id")
        .agg(
            F.expr(f"hll_sketch_agg(seen, {REACH_SKETCH_BITS}) AS sketch"),
            F.expr("array(count_if(seen != driver_id)) AS reaches"),
        )
    )
    next_reach = "greatest(array_max(reaches), hll_sketch_estimate(sketch) - 1)"
    for _ in range(1, max_hops):
        propagated = (
            edges.select(*PAIR_KEYS)
            .join(sketches, "driver_id")
            .selectExpr("rival_id AS driver_id", "sketch")
        )
        sketches = materialize(
            sketches.unionByName(propagated, allowMissingColumns=True)
            .groupBy("driver_id")
            .agg(
                F.expr("hll_union_agg(sketch) AS sketch"),
                F.expr("any_value(reaches, true) AS reaches"),
            )
            .withColumn("reaches", F.expr(f"array_append(reaches, {next_reach})"))
        )
    reach_by_hop = sketches.selectExpr(
        "driver_id", "reaches[0] AS teammates", "posexplode(reaches) AS (hop, reach)"
    )
    return reach_by_hop.selectExpr(
        "driver_id", "hop + 1 AS max_hops", "teammates", "reach"
    )
