import itertools
import random
from collections import Counter
from unittest.mock import Mock

import pytest

from samecar.operators import chains, panels, search, sweep, walks
from tests import brute_force
from tests.support import (
    EDGE_SCHEMA,
    assert_same_rows,
    make_df,
    add_reverse_edges,
    get_physical_plan,
    make_random_pairings,
    capture_shuffled_columns,
)

PAIR_SCHEMA = "from_id long, to_id long, depth int"

# Disjoint graphs, identified by the tens digit of their driver IDs.
PAIRINGS = [
    *[(11, 12, 10, -100), (11, 13, 50, -20), (13, 12, 30, -40)],
    *[
        (21, 22, 10, -10),
        (22, 23, 10, -10),
        (23, 24, 10, -10),
        (22, 25, 10, 30),
        (25, 26, 10, 30),
        (26, 24, 10, 30),
    ],
    *[(31, 32, 10, 5), (31, 33, 10, 1), (32, 33, 10, 7), (33, 34, 10, 2)],
    *[
        (a, b, 10, 1)
        for a, b in [
            (41, 42),
            (42, 43),
            (42, 44),
            (44, 43),
            (41, 45),
            (45, 46),
            (46, 44),
        ]
    ],
    *[
        (51, 52, 10, 1),
        (51, 53, 40, 3),
        (52, 54, 20, 1),
        (53, 54, 30, 3),
        (54, 55, 25, 1),
    ],
]
# (origin, target, depth): (chains, delta), computed by hand.
EXPECTED_CHAINS = {
    (11, 12, 0): ([[12]], -100.0),
    (11, 12, -1): ([[12]], -100.0),
    (11, 12, 1): ([[12], [13, 12]], -70.0),
    (11, 12, 2**31 - 1): ([[12], [13, 12]], -70.0),
    (12, 11, 1): ([[11], [13, 11]], 70.0),
    (11, 11, 1): ([[12, 11], [13, 11]], 0.0),
    (21, 24, 0): ([[22, 23, 24]], -30.0),
    # Comparisons can be asymmetric: each of these drivers comes out slower than the other.
    (21, 24, 1): ([[22, 23, 24], [22, 25, 26, 24]], 25.0),
    (24, 21, 1): ([[23, 22, 21]], 30.0),
    # Chains reach intermediate drivers only by shortest paths, and stop expanding at a neighbour of the target.
    (31, 34, 1): ([[33, 34]], 3.0),
    (34, 31, 1): ([[33, 31]], -3.0),
    (41, 43, 1): ([[42, 43]], 2.0),
    (41, 43, 2): ([[42, 43], [45, 46, 44, 43]], 3.0),
    (51, 55, 1): ([[52, 54, 55], [53, 54, 55]], 205 / 35),
}
UNREACHABLE_PAIRS = [(11, 21, 1), (11, 99, 1), (99, 11, 1), (99, 99, 1), (None, 11, 1)]


def test_chains_match_hand_computed_results(spark):
    edges_df = make_df(spark, add_reverse_edges(PAIRINGS), EDGE_SCHEMA)
    pairs_df = make_df(
        spark, [*EXPECTED_CHAINS, *EXPECTED_CHAINS, *UNREACHABLE_PAIRS], PAIR_SCHEMA
    )
    chains_df = chains.list_chains(edges_df, pairs_df).select(*pairs_df.columns, "path")
    assert_same_rows(
        chains_df.collect(),
        [
            (*pair, path)
            for pair, (paths, _) in EXPECTED_CHAINS.items()
            for path in paths
        ],
    )
    assert_same_rows(
        chains.compare_pairs(edges_df, pairs_df).collect(),
        [
            (*pair, delta, len(paths[0]))
            for pair, (paths, delta) in EXPECTED_CHAINS.items()
        ],
        tolerance=0,
    )


@pytest.fixture(scope="module")
def tangle():
    """Return edges, adjacency and query pairs (mixed depths, some unreachable) for sparse to dense random graphs."""
    edge_rows = add_reverse_edges(
        make_random_pairings(1, 12, 40, (0.9, 1.6))
        + make_random_pairings(2, 4, 60, (2, 5))[:-40]
    )
    graph = brute_force.build_adjacency(edge_rows)
    rng = random.Random(3)
    pairs = set()
    for origin in graph:
        targets = [
            *rng.choices(list(brute_force.compute_hop_distances(graph, origin)), k=6),
            rng.choice(list(graph)),
        ]
        pairs |= {(origin, target, rng.randrange(5)) for target in targets}
    return edge_rows, graph, sorted(pairs)


def test_list_chains_matches_brute_force_for_hub_and_non_hub_endpoints(
    spark, tangle, monkeypatch
):
    monkeypatch.setattr(walks, "hub_degree", lambda _: 5)
    edge_rows, graph, pairs = tangle
    expected = [
        (*pair, list(chain[1:]), len(chain) - 1, *brute_force.score(graph, chain))
        for pair in pairs
        for chain in brute_force.chains(graph, *pair)
    ]
    chains_df = chains.list_chains(
        make_df(spark, edge_rows, EDGE_SCHEMA), make_df(spark, pairs, PAIR_SCHEMA)
    )
    assert_same_rows(chains_df.collect(), expected)


def test_compare_pairs_matches_brute_force_with_shuffles_and_unbalanced_frontiers(
    spark, tangle, as_if_large, monkeypatch
):
    monkeypatch.setattr(walks, "hub_degree", lambda _: 7)
    monkeypatch.setattr(search, "IMBALANCE", 1.5)
    monkeypatch.setattr(search, "FREE_ROWS", 0)
    edge_rows, graph, pairs = tangle
    comparisons_df = chains.compare_pairs(
        make_df(spark, edge_rows, EDGE_SCHEMA), make_df(spark, pairs, PAIR_SCHEMA)
    )
    expected = [
        (*pair, delta)
        for pair in pairs
        if (delta := brute_force.compare(graph, *pair)) is not None
    ]
    assert_same_rows(comparisons_df.drop("shortest_hops").collect(), expected)


def test_compare_pairs_matches_brute_force_when_large_searches_span_partitions(
    spark, tangle, monkeypatch
):
    monkeypatch.setattr(search, "MOST_ROWS_PER_SEARCH", 100)
    monkeypatch.setattr(search, "_step", step_spy := Mock(wraps=search._step))
    edge_rows, graph, pairs = tangle
    comparisons_df = chains.compare_pairs(
        make_df(spark, edge_rows, EDGE_SCHEMA), make_df(spark, pairs, PAIR_SCHEMA)
    )
    expected = [
        (*pair, delta)
        for pair in pairs
        if (delta := brute_force.compare(graph, *pair)) is not None
    ]
    assert_same_rows(comparisons_df.drop("shortest_hops").collect(), expected)
    assert {call.kwargs["spread"] for call in step_spy.call_args_list} == {False, True}


def test_origins_with_many_targets_use_one_sweep_and_match_brute_force(
    spark, monkeypatch
):
    monkeypatch.setattr(chains, "FEWEST_TARGETS_TO_SWEEP", 20)
    monkeypatch.setattr(
        chains, "sweep_pairs", sweep_spy := Mock(wraps=chains.sweep_pairs)
    )
    edge_rows = add_reverse_edges(make_random_pairings(4, 3, 30, (1.4, 2.5)))
    graph = brute_force.build_adjacency(edge_rows)
    drivers = sorted(graph)
    pairs = {
        *itertools.product(drivers[::3], drivers, [-1, 1, 2, 3]),
        *zip(drivers, drivers[1:], itertools.repeat(1)),
    }
    edges_df = make_df(spark, edge_rows, EDGE_SCHEMA)
    pairs_df = make_df(spark, pairs, PAIR_SCHEMA)
    chains_by_pair = {pair: brute_force.chains(graph, *pair) for pair in pairs}

    expected_chains = [
        (*pair, list(chain[1:]), *brute_force.score(graph, chain))
        for pair in pairs
        for chain in chains_by_pair[pair]
    ]
    assert_same_rows(
        chains.list_chains(edges_df, pairs_df).drop("hops").collect(), expected_chains
    )
    expected_counts = Counter(
        (*pair, len(chain) - len(chains_by_pair[pair][0]))
        for pair in pairs
        for chain in chains_by_pair[pair]
    )
    counts_df = (
        chains.summarise_chains(edges_df, pairs_df)
        .groupBy(*pairs_df.columns, "extra_hops")
        .sum("chains")
    )
    assert {row[:4]: row[4] for row in counts_df.collect()} == expected_counts
    assert sweep_spy.call_count == 2


def test_sweep_matches_brute_force_for_every_target(spark, tangle):
    edge_rows, graph, _ = tangle
    origins = sorted(graph)[::9]
    comparisons_df = sweep.compare_from_origins(
        make_df(spark, edge_rows, EDGE_SCHEMA),
        make_df(spark, zip(origins), "origin long"),
    )
    expected = [
        (origin, target, hops, brute_force.compare(graph, origin, target))
        for origin in origins
        for target, hops in brute_force.compute_hop_distances(graph, origin).items()
    ]
    assert_same_rows(comparisons_df.collect(), expected)


def test_sweep_does_not_expand_hub_once_per_parent(spark):
    # Every parent links to the hub and to one of the hub's teammates: 400 million paths if fully enumerated.
    origin, hub, parents = 0, 10**6, range(1, 20_001)
    pairings = [
        row
        for p in parents
        for row in ((origin, p, 5, 1), (p, hub, 5, 1), (p, -p, 5, 1), (hub, -p, 5, 7))
    ]
    comparisons_df = sweep.compare_from_origins(
        make_df(spark, add_reverse_edges(pairings), EDGE_SCHEMA),
        make_df(spark, [(origin,)], "origin long"),
    )
    delta_stats_df = comparisons_df.filter("driver_id < 0").selectExpr(
        "min(delta)", "max(delta)", "count(*)"
    )
    mean = (2 + 9 * (len(parents) - 1)) / len(parents)
    assert_same_rows(delta_stats_df.collect(), [(mean, mean, len(parents))])


LAYERS = [[0], *([100 * level + i for i in range(10)] for level in range(1, 12)), [1]]
LAYERED_PAIRINGS = [
    (a, b, 7, b % 10)
    for layer, next_layer in itertools.pairwise(LAYERS)
    for a in layer
    for b in next_layer
]


def test_compare_pairs_aggregates_100_billion_chains_without_enumerating_them(spark):
    edges_df = make_df(spark, add_reverse_edges(LAYERED_PAIRINGS), EDGE_SCHEMA)
    comparisons_df = chains.compare_pairs(
        edges_df, make_df(spark, [(0, 1, 1)], PAIR_SCHEMA)
    )
    assert_same_rows(comparisons_df.collect(), [(0, 1, 1, 11 * 4.5 + 1, 12)])


def test_search_does_not_expand_hub_as_origin_target_or_intermediate_node(
    spark, monkeypatch
):
    spokes = range(1, 2001)
    pairings = [row for i in spokes for row in ((0, i, 10, 1), (i, -i, 10, 2))]
    expected = [
        row
        for i in spokes[:-1]
        for row in ((-i, -i - 1, 1, 0.0, 4), (0, -i, 1, 3.0, 2), (-i, 0, 1, -3.0, 2))
    ]
    pairs = [row[:3] for row in expected]
    planned_row_counts = []
    monkeypatch.setattr(
        search,
        "task_count",
        lambda _, row_count, *__: planned_row_counts.append(row_count) or 2,
    )
    comparisons_df = chains.compare_pairs(
        make_df(spark, add_reverse_edges(pairings), EDGE_SCHEMA),
        make_df(spark, pairs, PAIR_SCHEMA),
    )
    assert_same_rows(comparisons_df.collect(), expected)
    assert max(planned_row_counts) <= 20 * len(pairs)


RANDOM_EDGES = add_reverse_edges(
    make_random_pairings(1, 10, 14, (1.3, 1.8)) + make_random_pairings(2, 4, 40, (2, 4))
)


def make_grouped_pairs(graph, depths):
    """Return all pairs within overlapping groups, each sampled from one connected component plus one random driver."""
    rng, pairs = random.Random(5), []
    for group_id, driver in enumerate(sorted(graph)[::12]):
        members = {
            *rng.choices(list(brute_force.compute_hop_distances(graph, driver)), k=9),
            rng.choice(list(graph)),
        }
        pairs += [
            (*pair, depth, group_id)
            for pair in itertools.permutations(members, 2)
            for depth in depths
        ]
    return pairs


def assert_groups_equal_brute_force(spark, edge_rows, pairs):
    graph = brute_force.build_adjacency(edge_rows)
    pairs_df = make_df(spark, pairs, f"{PAIR_SCHEMA}, heat int")
    comparisons_df = chains.compare_pairs(
        make_df(spark, edge_rows, EDGE_SCHEMA), pairs_df, group=["heat"]
    )
    expected = [
        (*pair, brute_force.compare(graph, *pair), len(pair_chains[0]) - 1)
        for pair in {pair[:3] for pair in pairs}
        if (pair_chains := brute_force.chains(graph, *pair))
    ]
    assert_same_rows(comparisons_df.collect(), expected)


def test_grouped_search_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(
        chains,
        "search_pairs",
        Mock(side_effect=AssertionError("searched pair by pair")),
    )
    edge_rows = RANDOM_EDGES
    graph = brute_force.build_adjacency(RANDOM_EDGES)
    large_group_edges = add_reverse_edges(make_random_pairings(6, 1, 80, (2, 2)))
    assert len(brute_force.build_adjacency(large_group_edges)) > panels.SEATS
    large_group_pairs = [
        (*pair, 1, -1)
        for pair in itertools.permutations(
            brute_force.build_adjacency(large_group_edges), 2
        )
    ]
    assert_groups_equal_brute_force(
        spark,
        edge_rows + large_group_edges,
        make_grouped_pairs(graph, [-1, 0, 1, 2]) + large_group_pairs,
    )


def test_panels_over_row_limits_span_partitions_and_run_in_batches(
    spark, as_if_large, monkeypatch
):
    for name, value in {
        "SEATS": 4,
        "WAVES": 2,
        "MOST_ROWS_PER_STEP": 1_500,
        "MOST_ROWS_PER_PANEL": 100,
    }.items():
        monkeypatch.setattr(panels, name, value)
    monkeypatch.setattr(panels, "_meetings", batch_spy := Mock(wraps=panels._meetings))
    monkeypatch.setattr(panels, "_step", step_spy := Mock(wraps=panels._step))
    edge_rows = add_reverse_edges(make_random_pairings(7, 3, 12, (2, 2.5)))
    assert_groups_equal_brute_force(
        spark,
        edge_rows,
        make_grouped_pairs(brute_force.build_adjacency(edge_rows), [1, 2]),
    )
    assert batch_spy.call_count > 1
    assert {call.kwargs["spread"] for call in step_spy.call_args_list} == {False, True}


def test_search_step_on_large_graphs_shuffles_frontiers_but_not_edges(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(
        search,
        "materialize_measured",
        materialize_spy := Mock(wraps=search.materialize_measured),
    )
    edges_by_season = {
        1: add_reverse_edges(PAIRINGS[1:3]),
        2: add_reverse_edges(PAIRINGS[:3]),
    }
    edges_df = make_df(
        spark,
        [(*row, season) for season, rows in edges_by_season.items() for row in rows],
        f"{EDGE_SCHEMA}, season int",
    )
    pairs_df = make_df(
        spark,
        [(11, 12, 1, season) for season in edges_by_season],
        f"{PAIR_SCHEMA}, season int",
    )
    comparisons_df = chains.compare_pairs(edges_df, pairs_df, by=["season"])
    assert_same_rows(
        comparisons_df.collect(), [(1, 11, 12, 1, -60.0, 2), (2, 11, 12, 1, -70.0, 1)]
    )
    assert {
        get_physical_plan(call.args[0]).count("Exchange")
        for call in materialize_spy.call_args_list
    } == {2}


def capture_bucket_changes(monkeypatch):
    """Return a set that records the sign (1, -1 or 0) of the bucket count change in each `hop_in_place` call."""
    original_hop = walks.HopTable.hop_in_place
    bucket_changes = set()

    def hop_spy(graph, rows, owner, stored_in, buckets, **kwargs):
        bucket_changes.add((buckets > stored_in) - (buckets < stored_in))
        return original_hop(graph, rows, owner, stored_in, buckets, **kwargs)

    monkeypatch.setattr(walks.HopTable, "hop_in_place", hop_spy)
    return bucket_changes


def test_bucketed_chains_match_brute_force_as_bucket_count_changes(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(
        search,
        "task_count",
        Mock(side_effect=itertools.chain([2, 2, 5], itertools.repeat(1))),
    )
    bucket_changes = capture_bucket_changes(monkeypatch)
    edge_rows = add_reverse_edges(make_random_pairings(8, 4, 20, (1.3, 2.5)))
    graph = brute_force.build_adjacency(edge_rows)
    pairs = [(a, b, (a + b) % 4) for a in graph for b in list(graph)[::5]]
    expected = [
        (*pair, list(chain[1:]), len(chain) - 1, *brute_force.score(graph, chain))
        for pair in pairs
        for chain in brute_force.chains(graph, *pair)
    ]
    chains_df = chains.list_chains(
        make_df(spark, edge_rows, EDGE_SCHEMA),
        make_df(spark, pairs + UNREACHABLE_PAIRS, PAIR_SCHEMA),
    )
    assert_same_rows(chains_df.collect(), expected)
    assert bucket_changes == {-1, 0, 1}


def test_bucketed_panels_match_brute_force_as_bucket_count_changes(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(
        panels,
        "task_count",
        Mock(side_effect=itertools.chain([2, 2, 5], itertools.repeat(1))),
    )
    monkeypatch.setattr(panels, "MOST_ROWS_PER_STEP", 1_500)
    monkeypatch.setattr(panels, "WAVES", 2)
    monkeypatch.setattr(panels, "_meetings", batch_spy := Mock(wraps=panels._meetings))
    bucket_changes = capture_bucket_changes(monkeypatch)
    edge_rows = add_reverse_edges(make_random_pairings(7, 3, 12, (2, 2.5)))
    assert_groups_equal_brute_force(
        spark,
        edge_rows,
        make_grouped_pairs(brute_force.build_adjacency(edge_rows), [1, 2]),
    )
    assert batch_spy.call_count > 1
    assert bucket_changes == {-1, 0, 1}


@pytest.mark.parametrize(
    ("module", "group"), [(panels, ["heat"]), (search, [])], ids=["panels", "pairs"]
)
def test_hop_with_fewer_buckets_than_shuffle_partitions_does_not_shuffle_chains(
    spark, as_if_large, settings, monkeypatch, module, group
):
    settings({"spark.sql.shuffle.partitions": "11"})
    monkeypatch.setattr(walks, "MOST_SPARE_ROOM", 2)
    monkeypatch.setattr(
        module,
        "task_count",
        Mock(side_effect=itertools.chain([2, 3], itertools.repeat(2))),
    )
    bucket_changes = capture_bucket_changes(monkeypatch)
    shuffled_columns = capture_shuffled_columns(monkeypatch, module)
    path_edges_df = make_df(
        spark,
        add_reverse_edges((driver, driver + 1, 5, 10) for driver in range(6)),
        EDGE_SCHEMA,
    )
    comparisons_df = chains.compare_pairs(
        path_edges_df,
        make_df(spark, [(0, 6, 1, 1)], f"{PAIR_SCHEMA}, heat int"),
        group=group,
    )
    assert_same_rows(comparisons_df.collect(), [(0, 6, 1, 60.0, 6)])
    assert bucket_changes >= {-1, 1}
    assert not any("chains" in columns for columns in shuffled_columns[1:])
