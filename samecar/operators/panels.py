"""Find the chains within a group, such as a cohort, with one search per driver instead of one per pair.

As in `search`, frontiers expand from the origins and from every gate of the targets. The gates start `depth` hops
ahead, so no qualifying chain is found at a node that its origin reaches through a gate. Each frontier is therefore
independent of the opposite endpoint and can be reused for all pairs of its driver.

A group is partitioned into *panels*: batches of at most `SEATS` origins and as many targets, so that a set of origins
fits in a 64-bit mask with one bit per seat. Each step extends chains by two hops: a gate's frontier intersects the
*near* origins one level behind their frontier, and the *far* origins on their frontier.

Search state columns, in addition to those of `walks`
    panel, seat  batch and bit index of the driver whose search the row belongs to
    via          the gate that the row's search started from; null for an origin's rows
    level        hops taken by the gates' frontiers, counted from the target
    waiting      bitmask of origins that the row's gate has yet to reach; for an origin's rows, that origin
    met          bitmask of origins reached by any gate of the target
    met_earlier  same as `met`, excluding origins whose shortest chain has the latest length
    degree       teammate count of the row's node, which is the cost of expanding the row
    moving       true if the next step expands the row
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
    IterationCheckpoint,
    joins_within_buckets,
    materialize,
    materialize_measured,
    passing_steps,
    task_count,
)

SEATS = 64
# Maximum supported depth: `met` and `met_earlier` only look back this many hops.
DEEPEST_PANEL = 2
LEAST_ROWS_PER_TASK = 10_000
MOST_ROWS_PER_TASK = 500_000
MOST_ROWS_PER_PANEL = 2_000_000
# Above this total row count, panels are processed in sequential batches (waves) to bound scratch space.
MOST_ROWS_PER_STEP = 200_000_000
WAVES = 4

_FROM_ORIGIN = "via IS NULL"
_FROM_GATE = "via IS NOT NULL"
_HAS_STARTED = f"({_FROM_GATE} OR level >= depth)"
_MOVED = {
    "degree": "next_degree",
    "via": f"if({_FROM_GATE} AND hops = 0, next_node, via)",
}


def search_panels(
    graph: HopTable, searches: DataFrame, pair_count: int, record: str | None
) -> DataFrame:
    """Return the `walks.join_half_chains` result for (`search`, `group_key`, `from_id`, `to_id`, `depth`).

    The two endpoints of each search must differ.
    """
    panel_searches = materialize(_assign_panels(searches))
    pair_keys = ["panel", "from_seat", "to_seat"]
    intersections = _meetings(
        _init_frontiers(panel_searches, record),
        graph,
        pair_count,
        SEATS * graph.most_teammates,
    )
    return join_half_chains(
        reduce(DataFrame.union, intersections)
        .selectExpr("* EXCEPT (halves)", "seat AS to_seat", "inline(halves)")
        .join(panel_searches.select("search", *pair_keys).hint("merge"), pair_keys)
        .selectExpr(
            "*",
            f"min(half.hops + hops) OVER (PARTITION BY {', '.join(pair_keys)}) AS shortest_hops",
        )
    )


def _assign_panels(searches: DataFrame) -> DataFrame:
    """Assign each search a `panel`, and each of its endpoints a seat (bit index) in that panel."""
    driver_indices = (
        searches.selectExpr("group_key", "explode(array(from_id, to_id)) AS driver_id")
        .distinct()
        .selectExpr(
            "*",
            "row_number() OVER (PARTITION BY group_key ORDER BY driver_id) - 1 AS number",
        )
    )
    for side in ("from", "to"):
        searches = searches.join(
            driver_indices.toDF("group_key", f"{side}_id", f"{side}_no"),
            ["group_key", f"{side}_id"],
        )
    return searches.selectExpr(
        "search",
        f"min(search) OVER (PARTITION BY group_key, depth, from_no DIV {SEATS}, to_no DIV {SEATS}) AS panel",
        "int(greatest(depth, 0)) AS depth",
        "bigint(from_id) AS from_id",
        "bigint(to_id) AS to_id",
        f"from_no % {SEATS} AS from_seat",
        f"to_no % {SEATS} AS to_seat",
    )


def _init_frontiers(panel_searches: DataFrame, record: str | None) -> DataFrame:
    """Create the initial state, with one row for each origin and each target of a panel."""
    endpoints_expr = "stack(2, from_seat, bigint(NULL), from_id, to_seat, to_id, to_id) AS (seat, via, node)"
    return (
        panel_searches.selectExpr("*", endpoints_expr)
        .groupBy("panel", "depth", "seat", "via", "node")
        .agg(F.expr("bit_or(shiftleft(1L, from_seat)) AS waiting"))
        .selectExpr(
            "*",
            "0L AS met",
            "0L AS met_earlier",
            "0 AS level",
            "0L AS degree",
            *empty_chain(record),
        )
        .selectExpr("*", f"{_HAS_STARTED} AS moving")
    )


def _meetings(
    state: DataFrame,
    graph: HopTable,
    all_rows: float,
    largest_panel: int,
    buckets: int = 0,
) -> list[DataFrame]:
    """Run the searches to completion and return the frontier intersections (rows with non-null `halves`).

    `all_rows` and `largest_panel` are row count estimates for the first step.
    """
    spark, results = state.sparkSession, []
    checkpoints = IterationCheckpoint(spark)
    while not results or 0 < all_rows <= MOST_ROWS_PER_STEP:
        tasks = task_count(spark, all_rows, LEAST_ROWS_PER_TASK, MOST_ROWS_PER_TASK)
        spread = largest_panel > MOST_ROWS_PER_PANEL
        stored_in = buckets
        buckets = graph.buckets_for(tasks, buckets, spread)
        with passing_steps(spark), joins_within_buckets(spark):
            df, metrics = materialize_measured(
                _step(state, graph, tasks, stored_in, buckets, spread=spread),
                partial(checkpoints.replace, keys=["panel"], buckets=buckets),
                all_rows="count_if(needed) + coalesce(sum(if(moving, degree, 0)), 0)",
                largest_panel="max(if(needed, panel_rows, 0))",
                meetings="count(halves)",
            )
        if metrics["meetings"] or not results:
            intersections = df.filter("halves IS NOT NULL").selectExpr(
                "*", f"{half_chain_struct(df)} AS chain"
            )
            results.append(
                materialize(
                    intersections.select("panel", "seat", "node", "chain.*", "halves")
                )
            )
        state = df.filter("needed").select(*state.columns)
        all_rows = metrics["all_rows"]
        largest_panel = metrics["largest_panel"]
    for wave in range(WAVES if all_rows else 0):
        wave_state = state.filter(f"pmod(xxhash64(panel, level), {WAVES}) = {wave}")
        results += _meetings(
            wave_state,
            graph,
            max(all_rows / WAVES, largest_panel),
            largest_panel,
            buckets,
        )
    checkpoints.clear()
    return results


def _step(
    state: DataFrame,
    graph: HopTable,
    tasks: int,
    stored_in: int,
    buckets: int,
    spread: bool,
) -> DataFrame:
    """Return the state after one hop, with `needed`, `panel_rows` and `halves` as in a step of `search`."""
    df = state.withColumn("level", F.col("level") + 1)
    if stored_in and buckets:
        df = graph.hop_in_place(df, "panel", stored_in, buckets, **_MOVED)
    else:
        df = graph.hop_stored(df, **_MOVED)
        partition_keys = ["panel", "node"] if spread else ["panel"]
        df = (
            df.repartition(tasks, *partition_keys)
            if tasks > 1 or not graph.is_broadcast
            else df.coalesce(1)
        )
    df = _resolve_gates(
        _find_frontier_intersections(
            keep_first_visits(df, ["panel", "node", "seat", "via"])
        ),
        spread,
    )
    return _plan_next_hop(df, state.columns, spread).filter(
        "needed OR halves IS NOT NULL"
    )


def _find_frontier_intersections(df: DataFrame) -> DataFrame:
    """Annotate gate frontier rows with the `near` and `far` origins they intersect, and their chains as `meets`.

    Rows that return to their target are dropped. A row that is `on_other_gate` can only match that gate itself.
    """
    node_window = "OVER (PARTITION BY panel, node)"

    def seat_mask_sql(condition: str) -> str:
        return f"bit_or(if({condition}, shiftleft(1L, seat), 0L)) {node_window}"

    half_chain_expr = f"struct(seat AS from_seat, {half_chain_struct(df)} AS half)"
    candidate_mask = f"if({_FROM_GATE} AND behind = 0, if(on_other_gate, waiting & starts, waiting), 0L)"
    return (
        df.selectExpr(
            "*",
            f"if({_FROM_ORIGIN}, greatest(level - depth, 0), level) - hops AS behind",
        )
        .selectExpr(
            "*",
            f"{seat_mask_sql(f'{_FROM_ORIGIN} AND hops = 0')} AS starts",
            f"{seat_mask_sql(f'{_FROM_ORIGIN} AND behind = 1')} AS near_origins",
            f"{seat_mask_sql(f'{_FROM_ORIGIN} AND behind = 0')} AS far_origins",
            f"{seat_mask_sql(f'{_FROM_GATE} AND hops = 0')} AS targets",
            f"{seat_mask_sql(f'{_FROM_GATE} AND hops = 1')} AS gates",
            f"collect_list(if({_FROM_ORIGIN} AND behind <= 1, {half_chain_expr}, NULL)) {node_window} AS origins",
        )
        .filter(f"{_FROM_ORIGIN} OR hops = 0 OR bit_get(targets, seat) = 0")
        .selectExpr(
            "*",
            f"{_FROM_GATE} AND hops > 1 AND bit_get(gates, seat) = 1 AS on_other_gate",
        )
        .selectExpr(
            "*",
            f"{candidate_mask} & near_origins AS near",
            f"{candidate_mask} & far_origins AS far",
        )
        .selectExpr(
            "* EXCEPT (origins)",
            f"{_filter_chains_by_origin('origins', 'near | far')} AS meets",
        )
    )


def _resolve_gates(df: DataFrame, spread: bool) -> DataFrame:
    """Add two origin bitmasks: `counted` (qualifying intersections) and `wanted` (pending for any gate of the target).

    `met_by` holds the origins that the target had reached at the latest chain length and at each of the previous three.
    """

    def too_long_mask_sql(length_offset: str) -> str:
        return f"if(level > depth, met_by[{length_offset}], 0L)"

    is_expandable = f"{_FROM_GATE} AND behind = 0 AND NOT on_other_gate"
    df = with_group_totals(
        df,
        ["panel", "seat", "via"],
        spread,
        gate_near="bit_or(near)",
        gate_far="bit_or(far)",
    )
    df = with_group_totals(
        df.withColumn("waiting", F.expr("waiting & ~gate_near & ~gate_far")),
        ["panel", "seat"],
        spread,
        any_near="bit_or(gate_near)",
        any_far="bit_or(gate_far)",
        unsettled=f"bit_or(if({is_expandable}, waiting, 0L))",
    )
    met_by_expr = (
        "array(met | any_near | any_far, met | any_near, met, met_earlier) AS met_by"
    )
    return df.selectExpr("*", met_by_expr).selectExpr(
        "*",
        f"near | (far & ~gate_near & ~{too_long_mask_sql('depth + 1')}) AS counted",
        f"unsettled & ~{too_long_mask_sql('depth')} AS wanted",
    )


def _plan_next_hop(
    df: DataFrame, state_columns: Sequence[str], spread: bool
) -> DataFrame:
    """Mark the frontiers of unresolved pairs for expansion.

    Retain the gates, the frontiers and the previous level, which prevents backtracking.
    """
    df = with_group_totals(
        df,
        ["panel"],
        spread,
        all_wanted="bit_or(wanted)",
        spreading=f"bit_or(if({_FROM_ORIGIN} AND behind = 0, waiting, 0L))",
        panel_rows="sum(if(behind = 0, degree + 1, 1))",
    )
    waiting_mask = f"if(on_other_gate, 0L, waiting & spreading & if({_FROM_ORIGIN}, all_wanted, wanted))"
    updates = {
        "waiting": waiting_mask,
        "met": "met_by[0]",
        "met_earlier": "met_by[1]",
        "moving": f"{waiting_mask} != 0 AND behind = 0 AND {_HAS_STARTED}",
    }
    return df.selectExpr(
        *(f"{updates.get(name, name)} AS {name}" for name in state_columns),
        f"if({_FROM_GATE} AND hops <= 1, (wanted & spreading) != 0, {waiting_mask} != 0 AND behind <= 1) AS needed",
        "panel_rows",
        f"{_filter_chains_by_origin('meets', 'counted')} AS halves",
    )


def _filter_chains_by_origin(half_chains: str, origin_mask: str) -> str:
    """Return SQL that filters `half_chains` to the origins in `origin_mask`, or yields null if the mask is empty."""
    return f"if(({origin_mask}) = 0, NULL, filter({half_chains}, one -> bit_get({origin_mask}, one.from_seat) = 1))"
