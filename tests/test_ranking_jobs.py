"""End-to-end tests for jobs with no SQL equivalent, using a championship small enough to verify by brute force."""

import hashlib
import itertools

import numpy as np
import pytest

from samecar.plans import estimates
from tests import brute_force, tables
from tests.support import assert_same_rows, add_reverse_edges

# (driver, rival, laps, gap per lap), one race per pairing. The wins among drivers 1 to 5 form a cycle.
PAIRINGS = [
    (1, 2, 3, -50),
    (2, 3, 4, -40),
    (3, 4, 2, -70),
    (4, 5, 5, -30),
    (1, 5, 3, 60),
    (7, 8, 1, 10),
]
GRAPH = brute_force.build_adjacency(add_reverse_edges(PAIRINGS))
CYCLE_DRIVERS = range(1, 6)
DELTAS = {
    pair: brute_force.compare(GRAPH, *pair)
    for pair in itertools.permutations(CYCLE_DRIVERS, 2)
}
SLOWER_PAIRS = {pair for pair, delta in DELTAS.items() if delta > 0}
TRIAL_OUTCOMES = [
    brute_force.sorted_order(order, SLOWER_PAIRS)
    for order in itertools.permutations(CYCLE_DRIVERS)
]
POSITIONS_BY_DRIVER = {
    driver: np.array([order.index(driver) for order in TRIAL_OUTCOMES])
    for driver in CYCLE_DRIVERS
}


@pytest.fixture(scope="module")
def root(tmp_path_factory):
    """Write the championship tables and return their directory.

    Driver 6 never races, driver 9 has no teammate and is missing from the drivers table,
    and the cohorts contain duplicate and unknown driver IDs.
    """
    pairing_tables = tables.make_pairing_tables(PAIRINGS)
    return tables.write(
        tmp_path_factory.mktemp("championship"),
        results=[*pairing_tables["results"], tables.make_result_row(0, None, 9, 3)],
        lap_times=pairing_tables["lap_times"],
        drivers=[
            {"driver_id": driver, "driver_ref": None if driver == 2 else f"d{driver}"}
            for driver in range(1, 9)
        ],
        cohorts=tables.cohorts({1: [*CYCLE_DRIVERS, 1, 6, 7, 404], 2: [8], 3: [404]}),
    )


def test_approx_teammate_reach_is_exact_for_small_neighbourhoods(spark, root):
    expected = [
        (
            driver,
            max_hops,
            len(GRAPH[driver]),
            sum(
                0 < h <= max_hops
                for h in brute_force.compute_hop_distances(GRAPH, driver).values()
            ),
        )
        for driver in GRAPH
        for max_hops in (1, 2, 3)
    ]
    assert_same_rows(
        estimates.approx_teammate_reach(spark, root, most_hops=3).collect(), expected
    )


def test_bootstrap_interval_has_zero_width_for_single_race(spark, root):
    expected = [(a, b, 1, *[float(gap)] * 3) for a, b, _, gap in PAIRINGS]
    assert_same_rows(
        estimates.bootstrap_edge_intervals(spark, root).collect(), expected
    )
