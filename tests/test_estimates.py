import itertools

import numpy as np
import pytest
from samecar.operators.deltas import teammate_edges
from samecar.plans import estimates, inputs_sql
from samecar.runtime import materialize
from tests import tables
from tests.support import assert_same_rows, make_df, run_duckdb_query

DELTA_SCHEMA = "race_id long, constructor_id long, driver_id long, rival_id long, delta_ms long, laps long"


def make_race_deltas(spark, races_by_pair):
    rows = [
        row
        for team, ((a, b), races) in enumerate(races_by_pair.items())
        for race, (delta, laps) in enumerate(races)
        for row in ((race, team, a, b, delta, laps), (race, team, b, a, -delta, laps))
    ]
    return make_df(spark, rows, DELTA_SCHEMA)


def test_approx_lap_quantiles_are_observed_values_within_rank_tolerance(spark, league):
    sql = f"""WITH {inputs_sql.TIMED_LAPS} SELECT circuit_id, season, list(milliseconds)
              FROM timed JOIN races USING (race_id) WHERE circuit_id IS NOT NULL GROUP BY ALL"""
    durations = {
        row[:2]: np.array(row[2]) for row in run_duckdb_query(league, sql).fetchall()
    }
    rows = estimates.approx_lap_quantiles(spark, league).collect()
    assert_same_rows(
        [row[:4] for row in rows],
        [(*key, len(ms), int(ms.min())) for key, ms in durations.items()],
    )
    for row in rows:
        lap_times = durations[row[:2]]
        for quantile, value in zip((0.1, 0.5, 0.9, 0.99), row[4:]):
            assert value in lap_times
            assert (
                np.mean(lap_times < value) - 0.005
                <= quantile
                <= np.mean(lap_times <= value) + 0.005
            )


def test_approx_driver_counts_are_within_tolerance_and_ignore_duplicates_and_row_order(
    spark, tmp_path
):
    drivers_by_season = {2020: range(5000), 2021: range(4000, 7000), 2023: range(3)}
    races = [
        {"race_id": season, "season": season, "circuit_id": 1}
        for season in drivers_by_season
    ]
    races.append({"race_id": 0, "season": 0})
    laps = [
        tables.lap(race, driver, 1, 90)
        for race, drivers in drivers_by_season.items()
        for driver in drivers
    ]
    laps += [tables.lap(2023, -1, 1, 0), tables.lap(2023, -2, 1, None)]
    laps += [tables.lap(0, 1, 1, 90), tables.lap(9, 1, 1, 90)]
    datasets = {"once": laps, "twice": laps[::-1] * 2}
    roots = [
        tables.write(tmp_path / name, races=races, lap_times=rows)
        for name, rows in datasets.items()
    ]
    baseline_counts, duplicated_counts = (
        sorted(estimates.approx_timed_drivers(spark, root).collect()) for root in roots
    )
    assert [row.lap_rows for row in baseline_counts + duplicated_counts] == [
        5000,
        3000,
        3,
        10_000,
        6000,
        6,
    ]
    assert np.array(baseline_counts)[:, 3:] == pytest.approx(
        np.array([[5000, 5000], [3000, 7000], [3, 7000]]), rel=0.05
    )
    assert [row[3:] for row in duplicated_counts] == [
        row[3:] for row in baseline_counts
    ]
