"""Find the chains defined in `chains` for all pairs at once, using bidirectional breadth-first search (BFS).

One BFS starts from the origin and one from every gate. A gate is resolved when its frontier first intersects
the origin's. Two searches of half the radius visit far fewer nodes than one of the full radius, and take
half the steps. Each step is one join with the edges, one shuffle and one checkpoint:

1. `_advance_frontiers` expands the frontiers by one hop.
2. `keep_first_visits` drops revisits and merges equivalent chains.
3. `_find_frontier_intersections` matches the gates' frontiers with the origin's.
4. `_resolve_gates` marks the matched gates as resolved.
5. `_plan_next_hop` decides which sides of each pair expand next.

Three rules limit the skew caused by a *hub*, a driver with very many teammates. A side that would cost
much more to expand waits for the other, so an intermediate hub is reached rather than expanded. A hub's gates
are created lazily, as the origin's search reaches them. Once any single search is too large for one task, the
step runs in `spread` mode: rows are also partitioned by node, and totals are aggregated and joined back. Otherwise, if
the graph is too large to broadcast, the state stays bucketed by search and only the frontier edges are shuffled.

Search state columns, in addition to those of `walks`
    search        the pair's id
    hub           the target, if it is a hub
    via           the gate that the row's search started from; null for the origin's rows
    origin_level  hops taken by the origin's frontier
    target_level  hops taken by the gates' frontiers, counted from the target
    max_hops      maximum length of a qualifying chain; null until the frontiers first intersect
    degree        teammate count of the row's node, which is the cost of expanding the row
    seeking       false once the row cannot be extended: its gate is resolved, or it has reached a gate
    moving        true if the next step expands the row
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from samecar.operators.walks import (
    HopTable,
    half_chain_struct,
    empty_chain,
    keep_first_visits,
    join_half_chains,
    with_group_totals,
)
from samecar.runtime import (
    checkpoint,
    joins_within_buckets,
    materialize_bucketed,
    materialize_measured,
    task_count,
)

# A side waits if expanding it would produce more than this multiple of the other side's rows, plus `FREE_ROWS`.
IMBALANCE = 4
FREE_ROWS = 32
# Each step computes the row count of the next; only the first needs an estimate.
FIRST_ROWS_PER_PAIR = 12
LEAST_ROWS_PER_TASK = 10_000
# A task sorts its rows several times, and should do so without spilling.
MOST_ROWS_PER_TASK = 500_000
MOST_ROWS_PER_SEARCH = 2_000_000

_FROM_ORIGIN = "via IS NULL"
_FROM_GATE = "via IS NOT NULL"
# Matches rows whose node is the gate itself or the target.
_IS_GATE = f"({_FROM_GATE} AND hops <= 1)"
_MOVED = {
    "degree": "next_degree",
    "seeking": "true",
    "via": f"if({_FROM_GATE} AND hops = 0, next_node, via)",
}


def search_pairs(
    graph: HopTable, searches: DataFrame, pair_count: int, record: str | None
) -> DataFrame:
    """Return the `walks.join_half_chains` result for `pair_count` rows of (`search`, `from_id`, `to_id`, `depth`)."""
    state = _init_frontiers(searches, graph, record)
    estimates = {
        "all_rows": FIRST_ROWS_PER_PAIR * pair_count,
        "largest_search": graph.most_teammates,
    }
    step_results, buckets = [], 0
    while estimates["all_rows"] or not step_results:
        tasks = task_count(
            state.sparkSession,
            estimates["all_rows"],
            LEAST_ROWS_PER_TASK,
            MOST_ROWS_PER_TASK,
        )
        spread = estimates["largest_search"] > MOST_ROWS_PER_SEARCH
        stored_in = buckets
        buckets = graph.buckets_for(tasks, buckets, spread)
        with joins_within_buckets(state.sparkSession):
            df, estimates = materialize_measured(
                _step(state, graph, tasks, stored_in, buckets, spread=spread),
                (
                    partial(materialize_bucketed, keys=["search"], buckets=buckets)
                    if buckets
                    else checkpoint
                ),
                all_rows="count_if(needed) + sum(if(moving, degree, 0))",
                largest_search="max(if(needed, search_rows, 0))",
            )
        step_results.append(df)
        state = df.filter("needed").drop("needed", "halves", "search_rows")
    intersections = reduce(DataFrame.union, step_results)
    return join_half_chains(
        intersections.selectExpr(
            "*", "max_hops - depth AS shortest_hops", "explode(halves) AS half"
        )
    )


def _init_frontiers(
    searches: DataFrame, graph: HopTable, record: str | None
) -> DataFrame:
    """Create one initial row for the origin and one for the target, which acts as the gate of the direct edge.

    A hub is not expanded on the first hop; if both endpoints are hubs, the origin is. When the origin is not
    expanded, the target's hop finds the direct edge instead.
    """
    endpoints = graph.with_hub_degree(
        graph.with_hub_degree(searches, "from_id"), "to_id"
    )
    origin_moves = "(from_id_hub_degree IS NULL OR to_id_hub_degree IS NOT NULL)"
    return endpoints.selectExpr(
        "search",
        *graph.by,
        "if(to_id_hub_degree IS NULL, NULL, to_id) AS hub",
        "bigint(greatest(depth, 0)) AS depth",
        "bigint(NULL) AS max_hops",
        f"int({origin_moves}) AS origin_level",
        "1 AS target_level",
        f"""stack(2, bigint(NULL), bigint(from_id), from_id_hub_degree, true, {origin_moves},
                     bigint(to_id), bigint(to_id), to_id_hub_degree, {origin_moves}, to_id_hub_degree IS NULL)
            AS (via, node, degree, seeking, moving)""",
        *empty_chain(record),
    )


def _step(
    state: DataFrame,
    graph: HopTable,
    tasks: int,
    stored_in: int,
    buckets: int,
    spread: bool,
) -> DataFrame:
    """Return the state after one hop, with three additional columns.

    `needed` marks the input rows of the next step, and `search_rows` is an upper bound on their search's row
    count in that step. `halves` holds the origin's half-chains that form a qualifying chain with the row.
    """
    if stored_in and buckets:
        df = graph.hop_in_place(state, "search", stored_in, buckets, **_MOVED)
    else:
        df = _advance_frontiers(state, graph)
        partition_keys = ["search", "node"] if spread else ["search"]
        # The last few distant pairs take many steps with very few rows, which are not worth a shuffle.
        df = (
            df.repartition(tasks, *partition_keys)
            if tasks > 1 or not graph.is_broadcast
            else df.coalesce(1)
        )
    df = _resolve_gates(
        _find_frontier_intersections(keep_first_visits(df, ["search", "node", "via"])),
        spread,
    )
    return _plan_next_hop(df, state.columns, spread).filter(
        "needed OR halves IS NOT NULL"
    )


def _advance_frontiers(state: DataFrame, graph: HopTable) -> DataFrame:
    """Expand the frontiers by one hop. The target's first hop creates its gates; a hub's are added when reached."""
    df = graph.hop_stored(state, **_MOVED)
    if not graph.has_hubs:
        return df
    reached_gates = (
        df.filter(f"{_FROM_ORIGIN} AND hops = origin_level")
        .join(graph.edges_to_hubs(), [*graph.by, "node", "hub"])
        .join(state.select("search", "node"), ["search", "node"], "left_anti")
        .dropDuplicates(["search", "node"])
    )
    hop_from_hub = {
        "via": "node",
        "hops": "1",
        "bottleneck": "laps",
        "chains": "1d",
        "total": "-delta_per_lap",
        "trail": "array(hub)",
        "steps": "array(~step)",
    }
    return df.union(
        reached_gates.selectExpr(
            *(f"{hop_from_hub.get(c, c)} AS {c}" for c in df.columns)
        )
    )


def _find_frontier_intersections(df: DataFrame) -> DataFrame:
    """Attach the origin's chains, as `meets`, to the gate rows whose node is on the origin's frontier.

    Drop gate rows that reached another gate or are behind that frontier. On a search's last hop, drop all rows
    without an intersection.
    """
    node_window = "OVER (PARTITION BY search, node)"
    origin_hops = f"min(if({_FROM_ORIGIN}, hops, NULL)) {node_window}"
    is_invalid_path = f"{_FROM_GATE} AND (behind_origin OR (at_gate AND hops > 1))"
    is_unmatched_at_limit = (
        "meets IS NULL AND (origin_level + target_level >= max_hops) IS TRUE"
    )
    return df.selectExpr(
        "*",
        f"bool_or({_IS_GATE}) {node_window} AND {origin_hops} IS DISTINCT FROM 0 AS at_gate",
        f"({origin_hops} < origin_level) IS TRUE AS behind_origin",
        f"""CASE WHEN {_FROM_GATE} AND seeking AND {origin_hops} = origin_level
                 THEN collect_list(if({_FROM_ORIGIN}, {half_chain_struct(df)}, NULL)) {node_window} END AS meets""",
    ).filter(f"NOT ({is_invalid_path}) AND NOT ({is_unmatched_at_limit})")


def _resolve_gates(df: DataFrame, spread: bool) -> DataFrame:
    """Resolve gates that reached the origin's frontier, at `meeting_hops`, and stop origin rows that are on a gate."""
    min_hops_expr = "min(if(meets IS NULL, NULL, hops))"
    return with_group_totals(
        df, ["search", "via"], spread, meeting_hops=min_hops_expr
    ).selectExpr(
        "* EXCEPT (seeking)",
        f"if({_FROM_ORIGIN}, NOT at_gate, seeking AND meeting_hops IS NULL) AS seeking",
        f"if({_FROM_ORIGIN}, origin_level, target_level) - hops AS hops_behind_front",
    )


def _plan_next_hop(
    df: DataFrame, state_columns: Sequence[str], spread: bool
) -> DataFrame:
    """Choose which sides of each search to expand next.

    Retain the gates, the frontiers and the previous level, which prevents backtracking.
    """
    on_frontier = "seeking AND hops_behind_front = 0"
    costs_df = with_group_totals(
        df,
        ["search"],
        spread,
        present_rows="count(*)",
        nearest_meeting="min(meeting_hops)",
        origin_cost=f"sum(if({on_frontier} AND {_FROM_ORIGIN}, degree, NULL))",
        target_cost=f"sum(if({on_frontier} AND {_FROM_GATE}, degree, NULL))",
    )
    max_hops = "coalesce(max_hops, origin_level + nearest_meeting + depth)"
    hops_left = f"coalesce({max_hops} - origin_level - target_level, 2)"

    def can_also_expand(cost: str, cheaper_cost: str) -> str:
        return f"({hops_left} > 1 AND {cost} <= {IMBALANCE} * {cheaper_cost} + {FREE_ROWS})"

    origin_moves = f"hub IS NOT NULL OR origin_cost <= target_cost OR {can_also_expand('origin_cost', 'target_cost')}"
    target_moves = (
        f"target_cost < origin_cost OR {can_also_expand('target_cost', 'origin_cost')}"
    )
    planned_df = costs_df.selectExpr(
        "* EXCEPT (max_hops)",
        f"{max_hops} AS max_hops",
        f"origin_cost IS NOT NULL AND (target_cost IS NOT NULL OR hub IS NOT NULL) AND {hops_left} > 0 AS goes_on",
        f"{origin_moves} AS origin_moves",
        f"{target_moves} AS target_moves",
    )
    updates = {
        "moving": f"goes_on AND {on_frontier} AND if({_FROM_ORIGIN}, origin_moves, target_moves)",
        "origin_level": "origin_level + if(origin_moves, 1, 0)",
        "target_level": "target_level + if(target_moves, 1, 0)",
    }
    return planned_df.selectExpr(
        *(f"{updates.get(name, name)} AS {name}" for name in state_columns),
        f"goes_on AND ({_IS_GATE} OR (seeking AND hops_behind_front <= 1)) AS needed",
        "present_rows + if(origin_moves, origin_cost, 0) + if(target_moves, target_cost, 0) AS search_rows",
        "if(hops = meeting_hops AND origin_level + hops <= max_hops, meets, NULL) AS halves",
    )
