"""Compare any two drivers through *chains*: paths in the teammate graph.

For each neighbour of the target other than the origin, the candidates are the shortest paths from the origin
to that neighbour that avoid the target's other neighbours, each extended to the target. The direct edge is also
a candidate. A candidate is kept if it is at most `depth` hops longer than the shortest.

A chain's gap is the sum of its edges' gaps. Its weight is their minimum lap count, the *bottleneck*, because
a chain is only as reliable as its edge with the least data. Candidates depend on the target's neighbours, so the
two directions of a pair can use different chains, and one comparison need not be the negation of the other.

`search` runs a bidirectional search for each pair. An origin with many targets, such as a member of a very large
cohort, uses one single-source `sweep` instead. `group` names columns, such as a cohort id, that identify pairs
drawn from the same small set of drivers. It does not affect results, but lets them share searches in `panels`.

Every function here that takes `edges` reads it several times, so it should be materialized.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from samecar.keys import PATH_QUERY_KEYS
from samecar.operators.panels import DEEPEST_PANEL, search_panels
from samecar.operators.search import search_pairs
from samecar.operators.sweep import sweep_pairs
from samecar.operators.walks import HopTable
from samecar.runtime import materialize, materialize_measured

DEFAULT_DEPTH = 1

# Use a sweep if an origin has at least this many targets and per-pair searches would yield more rows than the graph.
FEWEST_TARGETS_TO_SWEEP = 100
ROWS_PER_SEARCH = 200
DEEPEST_SWEEP = 2


def compare_pairs(
    edges: DataFrame,
    pairs: DataFrame,
    by: Sequence[str] = (),
    group: Sequence[str] = (),
) -> DataFrame:
    """Return `delta`, the weighted mean gap of a pair's chains, and `shortest_hops`.

    `pairs` must contain `from_id`, `to_id` and `depth`. The result has one row per distinct connected pair.
    `by` names columns in both inputs that partition the data into independent graphs, such as one per season.
    """
    return (
        summarise_chains(edges, pairs, by, group)
        .groupBy(*by, *PATH_QUERY_KEYS)
        .agg(
            F.expr("sum(bottleneck * total) / sum(bottleneck * chains) AS delta"),
            F.expr("min(hops) AS shortest_hops"),
        )
    )


def summarise_chains(
    edges: DataFrame,
    pairs: DataFrame,
    by: Sequence[str] = (),
    group: Sequence[str] = (),
) -> DataFrame:
    """Summarise each pair's chains without enumerating them.

    Each row aggregates chains with the same `hops` and `bottleneck`: `chains` is their count and `total` is the
    sum of their gaps. `extra_hops` is how much longer they are than the pair's shortest chain.
    """
    return _find_chains(HopTable(edges, by), pairs, group=group)


def list_chains(edges: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return one row per chain: `path` (the ids after the origin), `hops`, `path_delta`, `bottleneck_laps`."""
    return _find_chains(HopTable(edges), pairs, "trail").selectExpr(
        *PATH_QUERY_KEYS,
        "path",
        "hops",
        "total AS path_delta",
        "bottleneck AS bottleneck_laps",
    )


def list_chain_edges(
    edges: DataFrame, pairs: DataFrame, group: Sequence[str] = ()
) -> DataFrame:
    """Return the distinct edges in each pair's chains: `node`, `next_node`, `laps`, `delta_per_lap`."""
    graph = HopTable(edges)
    traversed = _find_chains(graph, pairs, "steps", group).selectExpr(
        *PATH_QUERY_KEYS, "explode(steps) AS step"
    )
    return (
        traversed.join(graph.steps(), "step")
        .drop("step")
        .repartition("from_id", "to_id")
        .distinct()
    )


def with_weight_shares(chains: DataFrame) -> DataFrame:
    """Add `weight_share`, each chain's fraction of its pair's total weight, to the output of `list_chains`."""
    pair_weights = chains.groupBy(*PATH_QUERY_KEYS).agg(
        F.expr("sum(bottleneck_laps) AS pair_laps")
    )
    return chains.join(pair_weights, PATH_QUERY_KEYS).selectExpr(
        "* EXCEPT (pair_laps)", "bottleneck_laps / pair_laps AS weight_share"
    )


def _find_chains(
    graph: HopTable,
    pairs: DataFrame,
    record_mode: str | None = None,
    group: Sequence[str] = (),
) -> DataFrame:
    keys = [*graph.by, *PATH_QUERY_KEYS]
    if group:
        distinct_pairs = pairs.groupBy(*keys).agg(
            F.min(F.xxhash64(*group)).alias("group_key")
        )
    else:
        distinct_pairs = pairs.select(*keys).distinct()
    searches, stats = materialize_measured(
        distinct_pairs.dropna().selectExpr(
            "*", "monotonically_increasing_id() AS search"
        ),
        pair_count="count(*)",
        unfit_for_panels=f"count_if(from_id = to_id OR depth > {DEEPEST_PANEL})",
    )
    # Only a per-pair search can avoid expanding a hub, by waiting for the opposite frontier.
    use_panels = group and not (graph.by or graph.has_hubs or stats["unfit_for_panels"])
    search_fn = search_panels if use_panels else search_pairs
    pair_count = stats["pair_count"]
    sweep_searches = _select_sweep_searches(graph, searches)
    if sweep_searches is None:
        chains = search_fn(graph, searches, pair_count, record_mode)
    else:
        sweep_pair_count, max_depth = sweep_searches.selectExpr(
            "count(*)", "greatest(max(depth), 0)"
        ).first()
        remaining_searches = searches.join(sweep_searches, "search", "left_anti")
        chains = search_fn(
            graph, remaining_searches, pair_count - sweep_pair_count, record_mode
        ).union(sweep_pairs(graph, sweep_searches, max_depth, record_mode))
    return searches.join(chains, "search").drop("search", "group_key")


def _select_sweep_searches(graph: HopTable, searches: DataFrame) -> DataFrame | None:
    """Return the searches whose origin has enough targets for a sweep, or None if there are none.

    Graphs with hubs are excluded: hubs keep per-pair searches short and give a sweep many path suffixes.
    """
    if graph.by or graph.has_hubs:
        return None
    eligible = searches.filter(f"from_id != to_id AND depth <= {DEEPEST_SWEEP}")
    min_targets = max(FEWEST_TARGETS_TO_SWEEP, graph.size / ROWS_PER_SEARCH)
    origins = eligible.groupBy("from_id").count().filter(F.col("count") >= min_targets)
    return (
        None
        if origins.isEmpty()
        else materialize(eligible.join(origins, "from_id", "left_semi"))
    )
