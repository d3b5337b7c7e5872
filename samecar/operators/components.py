"""Connected components by iterative graph contraction.

Each task finds the components in its own partition and proposes a representative node, the *leader*, for each.
Every node takes its lowest-ranked proposed leader, and the links between leaders form the next, smaller graph.
Ranks are rehashed at each level, so every level removes a constant fraction of the nodes and the number of levels
is logarithmic regardless of the graph's diameter (Bögeholz, Brand and Todor, "In-database connected component
analysis", 2020).
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from samecar.kernels import linking
from samecar.runtime import materialize, materialize_counted

LINKS_PER_TASK = 1_000_000


def connected_components(
    links: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Given undirected links (`a`, `b`), return each `node` with the `leader` of its connected component."""
    links, link_count = materialize_counted(
        links.selectExpr("bigint(a) AS a", "bigint(b) AS b")
    )
    levels = []
    while link_count or not levels:
        num_partitions = max(1, math.ceil(link_count / links_per_task))
        partitioned = (
            links.repartition(num_partitions)
            if num_partitions > 1
            else links.coalesce(1)
        )
        levels.append(_elect_leaders(partitioned, len(levels), links_per_task))
        if num_partitions == 1:
            break
        contracted = contract_links(links, levels[-1]).filter("a != b")
        links, link_count = materialize_counted(
            contracted.selectExpr("least(a, b) AS a", "greatest(a, b) AS b").distinct()
        )
    leaders = levels.pop()
    for level in reversed(levels):
        leaders = materialize(map_to_leaders(level, "leader", leaders))
    return leaders


def map_to_leaders(df: DataFrame, node_col: str, leaders: DataFrame) -> DataFrame:
    """Replace each node in `node_col` with its leader, leaving unmatched nodes unchanged."""
    joined = df.join(
        leaders.selectExpr(f"node AS {node_col}", "leader AS followed"),
        node_col,
        "left",
    )
    return joined.selectExpr(
        *(f"coalesce(followed, {c}) AS {c}" if c == node_col else c for c in df.columns)
    )


def contract_links(links: DataFrame, leaders: DataFrame) -> DataFrame:
    """Replace both endpoints of each link (`a`, `b`) with their leaders."""
    return map_to_leaders(map_to_leaders(links, "a", leaders), "b", leaders)


def driver_networks(edges: DataFrame) -> DataFrame:
    """Return each `driver_id` in `edges` with `network`, the label of its connected component."""
    links = edges.filter("driver_id < rival_id").selectExpr(
        "driver_id AS a", "rival_id AS b"
    )
    return connected_components(links).selectExpr(
        "node AS driver_id", "leader AS network"
    )


def filter_connected_pairs(
    edges: DataFrame, pairs: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Filter out disconnected `pairs` (`from_id`, `to_id`) before a path search.

    Otherwise the search would traverse a whole component for each disconnected pair. `by` names columns in both
    inputs that partition the data into independent graphs. A hash collision can let a disconnected pair through,
    but never drops a connected one.
    """

    def hash_node(driver_col: str) -> str:
        return f"xxhash64({', '.join([*by, f'bigint({driver_col})'])})"

    links = edges.filter("driver_id < rival_id").selectExpr(
        f"{hash_node('driver_id')} AS a", f"{hash_node('rival_id')} AS b"
    )
    leaders = connected_components(links)
    return (
        pairs.selectExpr(
            "*", f"{hash_node('from_id')} AS a", f"{hash_node('to_id')} AS b"
        )
        .join(leaders.toDF("a", "leader"), "a")
        .join(leaders.toDF("b", "leader"), ["b", "leader"], "left_semi")
        .select(*pairs.columns)
    )


def _elect_leaders(links: DataFrame, level: int, links_per_task: int) -> DataFrame:
    ranked = links.selectExpr(
        "a", "b", f"xxhash64(a, {level}) AS a_rank", f"xxhash64(b, {level}) AS b_rank"
    )
    candidates = ranked.mapInArrow(
        partial(linking.local_leaders, chunk_links=links_per_task),
        "node long, leader long",
    )
    return materialize(
        candidates.groupBy("node").agg(
            F.expr(f"min_by(leader, xxhash64(leader, {level})) AS leader")
        )
    )
