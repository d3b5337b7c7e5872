"""Compare an origin with many targets, up to every driver in its network.

One breadth-first search per origin covers all targets, at a cost linear in the number of edges. Rows are
partitioned by origin and node, so even a single very large network is distributed across the whole cluster.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from samecar.operators.components import driver_networks
from samecar.operators.pairing import with_reversed_pairs
from samecar.operators.triangles import shared_teammates
from samecar.operators.walks import (
    AFTER_HOP,
    HopTable,
    half_chain_struct,
    empty_chain,
    join_half_chains,
    merge_equivalent_chains,
)
from samecar.runtime import checkpoint, materialize, materialize_measured

LEVELS_PER_WRITE = 3


def find_highest_degree_drivers(edges: DataFrame) -> DataFrame:
    """Return the driver with the most teammates in each network as `origin`, breaking ties by lowest id."""
    return (
        edges.groupBy("driver_id")
        .agg(F.expr("count(*) AS degree"))
        .join(driver_networks(edges), "driver_id")
        .groupBy("network")
        .agg(F.expr("min_by(driver_id, struct(-degree, driver_id)) AS origin"))
        .select("origin")
    )


def find_shortest_chains(
    graph: HopTable, origins: DataFrame, record: str | None = None
) -> DataFrame:
    """Return all shortest chains from each `origin` to each reachable `node`, merged as in `walks`."""
    state = origins.selectExpr(
        "origin", "origin AS node", "0 AS level", "true AS moving", *empty_chain(record)
    )
    results, has_frontier = [], True
    while has_frontier:
        for _ in range(LEVELS_PER_WRITE):
            state = (
                merge_equivalent_chains(graph.hop(state))
                .selectExpr(
                    "*", "min(hops) OVER (PARTITION BY origin, node) AS first_hops"
                )
                .filter("hops = first_hops")
                .selectExpr(
                    "* EXCEPT (first_hops, level)",
                    "level + 1 AS level",
                    "hops > level AS moving",
                )
            )
        state, metrics = materialize_measured(
            state, checkpoint, spreading="bool_or(moving)"
        )
        results.append(
            state.filter(f"hops > level - {LEVELS_PER_WRITE}") if results else state
        )
        # Edges are bidirectional, so keeping the last two levels is enough to prevent revisits.
        state = state.filter("hops >= level - 1")
        has_frontier = metrics["spreading"]
    return materialize(reduce(DataFrame.union, results).drop("level", "moving"))


def sweep_pairs(
    graph: HopTable, searches: DataFrame, most_depth: int, record: str | None
) -> DataFrame:
    """Return the `walks.join_half_chains` result for (`search`, `from_id`, `to_id`, `depth`); endpoints must differ.

    A gate is at most one level before the target. Every qualifying chain is therefore a shortest chain to that
    level, shared by all pairs with the same origin, plus a short suffix, shared by all pairs with the same target.
    """
    shortest_chains = find_shortest_chains(
        graph, searches.selectExpr("bigint(from_id) AS origin").distinct(), record
    )
    distances = shortest_chains.selectExpr(
        "origin AS from_id", "node AS to_id", "hops AS shortest_hops"
    ).distinct()
    prefixes = shortest_chains.selectExpr(
        "origin AS from_id",
        "node",
        "hops + 1 AS shortest_hops",
        f"{half_chain_struct(shortest_chains)} AS half",
    )
    return join_half_chains(
        searches.join(distances, ["from_id", "to_id"])
        .join(
            _find_chain_suffixes(
                graph, searches.select("to_id").distinct(), most_depth + 1, record
            ),
            "to_id",
        )
        .filter(
            "hops <= greatest(depth, 0) + 1 AND (node = from_id OR NOT on_other_gate)"
        )
        .join(prefixes, ["from_id", "node", "shortest_hops"])
        .selectExpr("*", "min(hops) OVER (PARTITION BY search, via) AS shortest_tail")
        .filter("hops = shortest_tail")
    )


def _find_chain_suffixes(
    graph: HopTable, targets: DataFrame, max_hops: int, record: str | None
) -> DataFrame:
    """Traverse backwards from each `to_id` through each gate (`via`), stopping at any other gate (`on_other_gate`)."""
    gates = graph.teammates().selectExpr(
        "node AS to_id", "next_node AS node", "true AS is_gate"
    )
    suffixes = targets.selectExpr(
        "to_id",
        "to_id AS node",
        "bigint(NULL) AS via",
        "true AS moving",
        *empty_chain(record),
    )
    for level in range(1, max_hops + 1):
        suffixes = (
            graph.hop(suffixes.drop("on_other_gate"), via="coalesce(via, next_node)")
            .filter("node != to_id")
            .join(gates, ["to_id", "node"], "left")
            .selectExpr(
                "* EXCEPT (is_gate)", "hops > 1 AND is_gate IS TRUE AS on_other_gate"
            )
            .selectExpr("*", f"hops = {level} AND NOT on_other_gate AS moving")
        )
    return materialize(suffixes)


def compare_from_origins(edges: DataFrame, origins: DataFrame) -> DataFrame:
    """Return (`origin`, `driver_id`, `hops`, `delta`), equivalent to `chains.compare_pairs` at depth 1 for all targets.

    A chain one hop longer than the shortest ends in parent -> gate -> target, where the gate is as far from the
    origin as the target, and the parent is either the origin or not a teammate of the target. Checking each parent
    would expand a hub once per parent. Instead, all chains to a gate are extended by the last hop together, and
    those whose last three drivers form a triangle are then subtracted.
    """
    shortest_chains = find_shortest_chains(HopTable(edges), origins)
    levels = shortest_chains.select("origin", "node", "hops")
    same_level_hops = shortest_chains.join(
        edges.withColumnsRenamed({"driver_id": "node", "rival_id": "next_node"}), "node"
    ).join(
        levels.withColumnRenamed("node", "next_node"),
        ["origin", "next_node", "hops"],
        "left_semi",
    )
    triangles = with_reversed_pairs(
        shared_teammates(edges), ["third_delta"]
    ).selectExpr(
        "driver_id AS node",
        "third_id",
        "rival_id AS next_node",
        "third_laps AS laps",
        "third_delta AS delta_per_lap",
    )
    corrections = shortest_chains.filter("hops > 0").withColumns(
        {name: -F.col(name) for name in ("chains", "total")}
    )
    corrections = corrections.join(triangles, "node")
    for driver_col in ("third_id", "next_node"):
        next_level = levels.selectExpr(
            "origin", f"node AS {driver_col}", "hops - 1 AS hops"
        )
        corrections = corrections.join(next_level, next_level.columns, "left_semi")
    hop_exprs = [
        f"{AFTER_HOP.get(name, name)} AS {name}" for name in shortest_chains.columns
    ]
    return (
        shortest_chains.union(same_level_hops.selectExpr(*hop_exprs))
        .union(corrections.selectExpr(*hop_exprs))
        .groupBy("origin", F.col("node").alias("driver_id"))
        .agg(
            F.expr("min(hops) AS hops"),
            F.expr(
                "coalesce(sum(bottleneck * total) / sum(bottleneck * chains), 0d) AS delta"
            ),
        )
    )
