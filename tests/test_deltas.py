import itertools
import random

import pyarrow.parquet as pq
import pytest

from samecar.operators import blocks, deltas, pairing
from samecar.plans import gaps
from samecar.sources.tables import MissingTableError
from tests import tables
from tests.support import (
    assert_same_rows,
    make_df,
    add_reverse_edges,
    get_physical_plan,
    get_columns_per_shuffle,
)

# (race, team, driver, laps completed, lap times)
ENTRIES = [
    (1, 10, 1, 3, [100, 101, 150]),
    (1, 10, 2, 2, [103, 104]),
    (2, 10, 1, 3, [100, 100, 100]),
    (2, 10, 2, 3, [99, 100, 100]),
    # The third car completes the fewest laps, so it sets the lap cap for the other two.
    (3, 20, 2, 2, [100, 500]),
    (3, 20, 3, 2, [102, 100]),
    (3, 20, 4, 1, [105]),
    # A car with zero completed laps excludes its whole team for that race.
    (4, 10, 1, 2, [100, 100]),
    (4, 10, 5, 0, []),
    (5, 30, 6, 1, [100]),
    # A missing lap row is not detected.
    (6, 40, 7, 2, [100, 100]),
    (6, 40, 8, 2, [101]),
    (7, 10, 1, 5, []),
    (7, 10, 3, 5, []),
    (8, None, 1, 1, [100]),
    (8, None, 9, 1, [200]),
]
EDGES = add_reverse_edges(
    [(1, 2, 5, -1), (2, 3, 1, -2), (2, 4, 1, -5), (3, 4, 1, -3), (7, 8, 2, 49.5)]
)


def write_entries(root, entries, copies=1):
    return tables.write(
        root,
        results=[tables.make_result_row(*row[:4]) for row in entries] * copies,
        lap_times=[
            lap
            for race, _, driver, _, lap_times in entries
            for lap in tables.run(race, driver, lap_times)
        ],
    )


@pytest.mark.parametrize("copies", [1, 3])
def test_edges_apply_team_lap_cap_and_ignore_duplicate_entries(spark, tmp_path, copies):
    root = write_entries(tmp_path, ENTRIES, copies)
    assert gaps.teammate_pairs(spark, root).count() == 16
    assert gaps.race_deltas(spark, root).count() == 12
    assert_same_rows(gaps.build_teammate_deltas(spark, root).collect(), EDGES)


def test_comparable_times_handle_lap_cap_at_any_block_offset(spark, tmp_path):
    lap_caps = range(1, 2 * blocks.BLOCK_LAPS + 3)
    durations = [2**lap for lap in range(40)]
    root = write_entries(tmp_path, [(cap, 1, 1, cap, durations) for cap in lap_caps])
    assert_same_rows(
        gaps.comparable_times(spark, root).collect(),
        [(cap, 1, 1, cap, 2**cap - 1) for cap in lap_caps],
    )


def test_timed_entries_shuffle_blocks_once_and_handle_missing_duplicate_and_null_laps(
    spark, as_if_large
):
    rng = random.Random(1)
    lap_numbers = [None, -20, 0, 1, 2, 15, 16, 17, 20, 32, 33, 70, 2**31 - 1]
    drivers = [None, *range(60)]
    entries = [
        (1, team, driver, rng.choice(lap_numbers))
        for driver in drivers
        for team in range(4)
    ]
    laps = [
        (1, driver, lap, rng.choice([None, 0, rng.randrange(-100, 10**6)]))
        for driver in drivers
        for lap in rng.choices(lap_numbers, k=rng.randrange(12))
    ]
    expected = []
    for race, team, driver, cap in entries:
        if driver is not None and cap is not None and cap > 0:
            lap_times = [
                ms
                for _, lap_driver, lap, ms in laps
                if lap_driver == driver and None not in (lap, ms) and lap <= cap
            ]
            expected += [(race, team, driver, cap, sum(lap_times))] if lap_times else []
    timed_df = deltas.timed_entries(
        make_df(
            spark,
            entries,
            "race_id long, constructor_id long, driver_id long, laps long",
        ),
        make_df(
            spark, laps, "race_id long, driver_id long, lap int, milliseconds long"
        ),
    )
    shuffled_columns = get_columns_per_shuffle(timed_df)
    assert_same_rows(timed_df.collect(), expected)
    assert shuffled_columns and not any(
        "elapsed" in columns for columns in shuffled_columns
    )


def test_rebuild_overwrites_table_with_zstd_compression(spark, tmp_path):
    gaps.build_teammate_deltas(
        spark, write_entries(tmp_path / "all", ENTRIES), tmp_path / "out"
    )
    rebuilt_df = gaps.build_teammate_deltas(
        spark, write_entries(tmp_path / "few", ENTRIES[:2]), tmp_path / "out"
    )
    assert_same_rows(rebuilt_df.collect(), add_reverse_edges([(1, 2, 2, -3)]))
    part_file = next((tmp_path / "out" / "teammate_lap_deltas.parquet").glob("part-*"))
    assert pq.read_metadata(part_file).row_group(0).column(0).compression == "ZSTD"


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(MissingTableError, match="'results'"):
        gaps.build_teammate_deltas(spark, str(tmp_path))


def test_group_spanning_multiple_tiles_yields_each_pair_once(spark, monkeypatch):
    monkeypatch.setattr(pairing, "DRIVERS_PER_TILE", 4)
    members_df = make_df(
        spark,
        [(1, i, 10 * i) for i in range(23)] + [(2, 5, 0)],
        "team int, driver_id long, grid int",
    )
    pairs_df = pairing.pair_drivers(
        pairing.with_group_size(members_df, ["team"]), ["team"], ["grid"]
    )
    assert_same_rows(
        pairs_df.collect(),
        [(1, a, 10 * a, b, 10 * b) for a, b in itertools.permutations(range(23), 2)],
    )


def test_race_deltas_scan_four_lap_columns_once_without_python_udfs(spark, league):
    plan = get_physical_plan(gaps.race_deltas(spark, league))
    assert (
        plan.count(
            "ReadSchema: struct<race_id:bigint,driver_id:bigint,lap:int,milliseconds:bigint>"
        )
        == 1
    )
    assert plan.count("FileScan") == 3
    assert "Python" not in plan and "Arrow" not in plan
