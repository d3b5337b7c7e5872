"""Tests for the teammate chain jobs on small synthetic graphs, with hand-computed expected values."""

import pytest

from samecar.operators import chains, search
from samecar.plans import comparisons, identities, networks
from tests import tables
from tests.support import assert_same_rows, capture_shuffled_columns, stored_steps

# (driver, rival, laps, delta per lap). The triangle 1, 2, 3 compares as 1 < 2 by 10, 2 < 3 by 10 and 3 < 1 by 10.
# Driver 4 is far slower than all three and exactly as fast as 5.
TRIANGLE = [(1, 2, 1, 20), (2, 3, 1, 20), (3, 1, 1, 20), (3, 4, 1, -100), (4, 5, 1, 0)]
# The longer path via 25 and 26 is included from 21 to 24, but not in the reverse direction.
DETOUR = [
    (21, 22, 3, -10),
    (22, 23, 1, -10),
    (23, 24, 1, -10),
    (22, 25, 3, 30),
    (25, 26, 3, 30),
    (26, 24, 3, 30),
]


@pytest.fixture(scope="module")
def root(tmp_path_factory):
    edge_case_drivers = [
        {"driver_id": 99, "driver_ref": "d1"},
        {"driver_id": 98, "driver_ref": "D404"},
        {"driver_id": 97},
    ]
    return tables.write(
        tmp_path_factory.mktemp("networks"),
        **tables.make_pairing_tables(TRIANGLE + DETOUR),
        drivers=tables.make_driver_rows([1, 2, 6, 21, 24]) + edge_case_drivers,
        cohorts=tables.cohorts(
            {1: [1, 2, 3, 3, 4, 5, 21, 404], 2: [21, 24, 25], 3: [24, 5]}
        ),
        pair_requests=[
            *tables.requests([(1, 2), (21, 24), (1, 1), (1, 21), (1, 6), (1, 404)]),
            {"request_id": 6},
        ],
    )


def test_each_request_returns_delta_or_first_failure_reason(spark, root):
    expected = [
        (0, 1, 2, "compared", -10.0),
        (1, 21, 24, "compared", (-30 + 3 * 80) / 4),
        (2, 1, 1, "compared", 0.0),
    ]
    expected += [(3, 1, 21, "not_connected", None), (4, 1, 6, "no_teammates", None)]
    expected += [
        (5, 1, None, "unknown_driver", None),
        (6, None, None, "unknown_driver", None),
    ]
    assert_same_rows(comparisons.compare_named_drivers(spark, root).collect(), expected)
    assert_same_rows(
        identities.resolve_ids(spark, root).collect(),
        [(*row[:3], 1) for row in expected],
    )
    expected_direct = [
        (0, 1, 2, 1, 20.0),
        *((*row[:3], None, None) for row in expected[1:]),
    ]
    assert_same_rows(comparisons.direct_deltas(spark, root).collect(), expected_direct)


def test_network_summaries_use_highest_degree_driver_as_benchmark(spark, root):
    expected_gaps = [
        (1, 3, 1, -10.0),
        (2, 3, 1, 10.0),
        (3, 3, 0, 0.0),
        (4, 3, 1, -100.0),
        (5, 3, 2, -100.0),
    ]
    assert_same_rows(
        comparisons.benchmark_gaps(spark, root).filter("driver_id < 20").collect(),
        expected_gaps,
    )
    expected_members = [
        *((d, 1, 5, 5) for d in range(1, 6)),
        *((d, 21, 6, 6) for d in range(21, 27)),
    ]
    assert_same_rows(
        networks.teammate_networks(spark, root).collect(), expected_members
    )
    adjacency_df = networks.teammate_graph(spark, root).filter("driver_id IN (6, 22)")
    assert_same_rows(
        adjacency_df.collect(),
        [(6, "d6", 0, 0, ""), (22, None, 3, 7, "21:3,23:1,25:3")],
    )
    expected_checks = [
        (a, b, 1, 20.0 * sign, 1, 1, -40.0 * sign, True)
        for a, b, sign in [(1, 2, 1), (2, 3, 1), (1, 3, -1)]
    ]
    assert_same_rows(
        networks.shared_teammate_check(spark, root).collect(), expected_checks
    )


@pytest.fixture(scope="module")
def seasons(tmp_path_factory):
    """Write a dataset where races in 2021 and 2022 indirectly link drivers 1 and 3, who become teammates in 2024.

    The last race is missing from the races table.
    """
    pairings = [
        (1, 2, 2, -10),
        (2, 3, 2, -20),
        (1, 3, 6, 10),
        (1, 2, 2, -30),
        (3, 4, 1, 5),
        (2, 4, 9, 500),
    ]
    return tables.write(
        tmp_path_factory.mktemp("seasons"),
        **tables.make_pairing_tables(pairings),
        races=[
            {"race_id": race, "season": year}
            for race, year in [*enumerate([2021, 2022, *[2024] * 3]), (9, 2023)]
        ],
        drivers=tables.make_driver_rows(range(1, 5)),
        pair_requests=tables.requests([(1, 3), (3, 3), (1, 404)]),
    )


def test_comparison_history_covers_every_season_since_first_chain(spark, seasons):
    expected = [
        (0, 2022, -30.0, 2),
        (0, 2023, -30.0, 2),
        (0, 2024, (6 * 10 + 2 * -40) / 8, 1),
    ]
    expected += [(1, season, 0.0, 2) for season in (2022, 2023, 2024)]
    assert_same_rows(comparisons.comparison_history(spark, seasons).collect(), expected)


def test_backtest_predicts_only_new_pairings_using_only_prior_seasons(spark, seasons):
    backtest_df = comparisons.new_pairing_backtest(spark, seasons).filter(
        "driver_id < rival_id"
    )
    assert_same_rows(
        backtest_df.collect(),
        [(1, 3, 6, 10.0, -30.0, False), (3, 4, 1, 5.0, None, None)],
    )


def test_error_bars_count_edge_shared_by_two_chains_once(spark, tmp_path):
    root = tables.write(
        tmp_path,
        **tables.make_pairing_tables(
            [
                (5, 2, 1, 7),
                (5, 2, 1, 13),
                (2, 3, 1, 4),
                (3, 1, 1, 4),
                (2, 4, 1, -4),
                (4, 1, 1, 4),
            ]
        ),
        drivers=tables.make_driver_rows(range(1, 6)),
        pair_requests=tables.requests([(5, 1), (2, 5), (5, 5), (5, 404)]),
    )
    expected = [(0, 14.0, (3**2 + 4 * 2**2) ** 0.5, 5, 4), (1, -10.0, 3.0, 1, 0)]
    assert_same_rows(comparisons.comparison_error_bars(spark, root).collect(), expected)


def test_error_bars_for_long_chain_do_not_materialize_table_per_hop(spark, tmp_path):
    pairing_tables = tables.make_pairing_tables(
        [(driver, driver + 1, 1, 10) for driver in range(4)]
    )
    requests = [{"request_id": 1, "from_ref": "d0", "to_ref": "d4"}]
    root = tables.write(
        tmp_path,
        **pairing_tables,
        drivers=tables.make_driver_rows(range(5)),
        pair_requests=requests,
    )
    with stored_steps(spark) as materialized_tables:
        assert_same_rows(
            comparisons.comparison_error_bars(spark, root).collect(),
            [(1, 40.0, 20.0, 4, 4)],
        )
    assert not any("bottleneck" in table.column_names for table in materialized_tables)


def assert_only_edges_are_shuffled(shuffled_columns):
    assert len(shuffled_columns) > 1
    for columns in shuffled_columns[1:]:
        assert "next_node" in columns
        assert not columns & {"via", "hops", "chains", "steps"}


def test_error_bars_on_large_graph_do_not_shuffle_chains_after_first_hop(
    spark, tmp_path, as_if_large, monkeypatch
):
    shuffled_columns = capture_shuffled_columns(monkeypatch, search)
    request_tables = {
        "drivers": tables.make_driver_rows([21, 24]),
        "pair_requests": tables.requests([(21, 24)]),
    }
    error_bars_df = comparisons.comparison_error_bars(
        spark,
        tables.write(tmp_path, **tables.make_pairing_tables(DETOUR), **request_tables),
    )
    assert_same_rows(
        error_bars_df.collect(),
        [(0, 52.5, (10**2 + 2 * 2.5**2 + 3 * 22.5**2) ** 0.5, 6, 6)],
    )
    assert_only_edges_are_shuffled(shuffled_columns)
    assert not set().union(*shuffled_columns) & {"laps", "delta_per_lap"}
