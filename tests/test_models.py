import itertools
from datetime import date

import numpy as np
import pyarrow.parquet as pq
import pytest

from samecar.models import ageing, circuits, duels, expected_laps, styles
from samecar.plans import gaps_sql, inputs_sql
from samecar.sources.tables import load_table
from tests import tables
from tests.support import assert_same_rows, run_duckdb_query

LATEST_RACES = (
    "SELECT race_id FROM races WHERE season = (SELECT max(season) FROM races)"
)


def copy_with_slower_laps(root, source_dir, predicate):
    """Copy the tables in `source_dir` to `root`, increasing the time of latest-season laps that match `predicate`."""
    latest_race_ids = {
        race for (race,) in run_duckdb_query(source_dir, LATEST_RACES).fetchall()
    }
    laps = pq.read_table(f"{source_dir}/lap_times.parquet").to_pylist()
    for lap in laps:
        if (
            lap["race_id"] in latest_race_ids
            and (lap["milliseconds"] or 0) > 0
            and predicate(lap)
        ):
            lap["milliseconds"] += 30_001
    tables.write(root, source_dir)
    tables.write_file(root / "lap_times.parquet", "lap_times", laps)
    return str(root)


def write_pairing_tables(root, pairings, races, **extra_tables):
    """Write tables for two-lap races, with one team per (race, driver, rival, gap per lap) tuple."""
    cars = [
        (race, team, d, ms)
        for team, (race, a, b, gap) in enumerate(pairings)
        for d, ms in ((a, gap), (b, 0))
    ]
    return tables.write(
        root,
        results=[
            tables.make_result_row(race, team, driver, 2)
            for race, team, driver, _ in cars
        ],
        lap_times=[
            lap
            for race, _, driver, ms in cars
            for lap in tables.run(race, driver, [90_000 + int(ms)] * 2)
        ],
        races=races,
        **extra_tables,
    )


@pytest.mark.parametrize(("years", "rows"), [([2020], 0), ([2000, 2004, 2008], 28)])
def test_age_curve_recovers_quadratic_or_is_empty_when_underdetermined(
    spark, tmp_path, years, rows
):
    def pace_loss(age):
        return 3 * (age - 30) + 2 * (age - 30) ** 2

    root = write_pairing_tables(
        tmp_path,
        [
            (year, 1, 2, pace_loss(year - 1976) - pace_loss(year - 1980))
            for year in years
        ]
        + [(years[0], 3, 4, 5000)],
        [
            {"race_id": year, "season": year, "race_date": date(year, 6, 1)}
            for year in years
        ],
        drivers=[
            {"driver_id": i, "dob": date(year, 6, 1)}
            for i, year in enumerate([1976, 1980, 1990], 1)
        ],
    )
    assert_same_rows(
        ageing.age_curve(spark, root).collect(),
        [(a, float(pace_loss(a)), 3) for a in range(18, 18 + rows)],
    )


def test_duel_model_beats_random_baseline(spark, data_dir, tmp_path):
    rows = duels.duel_winner_model(spark, data_dir / "sf0.01", tmp_path).collect()
    sql = f"""SELECT race_id, constructor_id, driver_id, rival_id, delta_ms < 0 FROM ({gaps_sql.RACE_DELTAS})
              WHERE driver_id < rival_id AND delta_ms != 0 AND race_id IN ({LATEST_RACES})"""
    assert_same_rows(
        [row[:5] for row in rows], run_duckdb_query(data_dir / "sf0.01", sql).fetchall()
    )
    log_loss = -np.mean(
        np.log(
            [
                row.win_probability if row.won else 1 - row.win_probability
                for row in rows
            ]
        )
    )
    assert log_loss < 0.85 * np.log(2)
    scorecard = load_table(spark, tmp_path, "duel_winner_scorecard").collect()
    assert_same_rows(
        scorecard, [("log loss", len(rows), float(log_loss), float(np.log(2)))]
    )


def test_duel_predictions_have_no_leakage_from_test_season_laps(
    spark, league, tmp_path
):
    modified_root = copy_with_slower_laps(
        tmp_path, league, lambda lap: lap["driver_id"] % 2
    )
    before, after = (
        {row[:4]: row for row in duels.duel_winner_model(spark, root).collect()}
        for root in (league, modified_root)
    )
    common_keys = before.keys() & after.keys()
    assert any(before[key].won != after[key].won for key in common_keys)
    assert all(
        0 < before[key].win_probability == after[key].win_probability < 1
        for key in common_keys
    )


def test_duel_win_probability_is_one_half_without_history(spark, tmp_path):
    root = write_pairing_tables(
        tmp_path,
        [(1, 1, 2, -5)],
        [{"race_id": 1, "season": 2024, "race_date": date(2024, 1, 1)}],
    )
    assert_same_rows(
        duels.duel_winner_model(spark, root).collect(), [(1, 0, 1, 2, True, 0.5)]
    )


def test_expected_lap_model_beats_previous_lap_baseline_without_lookahead(
    spark, league, tmp_path
):
    rows = expected_laps.expected_lap_model(spark, league).collect()
    sql = f"""WITH {inputs_sql.TIMED_LAPS}
              SELECT a.*, b.milliseconds FROM timed a JOIN timed b USING (race_id, driver_id)
              WHERE b.lap = a.lap - 1 AND race_id IN ({LATEST_RACES})"""
    assert_same_rows(
        [row[:5] for row in rows], run_duckdb_query(league, sql).fetchall()
    )
    actual, previous, predicted = np.array([row[3:] for row in rows]).T
    assert (predicted > 0).all() and np.abs(predicted - actual).mean() < 0.8 * np.abs(
        previous - actual
    ).mean()

    modified_df = expected_laps.expected_lap_model(
        spark, copy_with_slower_laps(tmp_path, league, lambda lap: lap["lap"] >= 5)
    )
    expected = [(*row[:3], row.predicted_ms) for row in rows if row.lap <= 5]
    assert_same_rows(
        modified_df.filter("lap <= 5").drop("actual_ms", "previous_ms").collect(),
        expected,
    )


def test_expected_lap_model_backs_off_to_coarser_group_without_capping_ratio(
    spark, tmp_path
):
    training_laps = [
        lap for driver in range(3) for lap in tables.run(1, driver, [1_000, 40_000])
    ]
    races = [{"race_id": 1, "season": 2023}, {"race_id": 2, "season": 2024}]
    root = tables.write(
        tmp_path,
        races=races,
        lap_times=training_laps + tables.run(2, 1, [2_000, 2_000]),
    )
    assert expected_laps.expected_lap_model(
        spark, root
    ).first().predicted_ms == pytest.approx(80_000, rel=1e-3)


def test_style_clustering_raises_when_not_converged(spark, league, monkeypatch):
    monkeypatch.setattr(styles, "MOST_STEPS", 1)
    with pytest.raises(ArithmeticError, match="did not settle"):
        styles.driver_style_clusters(spark, league)


def test_style_clustering_is_near_optimal(spark, league):
    rows = styles.driver_style_clusters(spark, league).collect()
    sql = f"""WITH {inputs_sql.TIMED_LAPS},
              flying AS (SELECT *, min(milliseconds) OVER (PARTITION BY race_id, driver_id) AS best,
                                100 * milliseconds <= 107 * best AS clean FROM timed WHERE lap >= 2)
              SELECT driver_id, avg(clean::INT), avg(milliseconds / best) FILTER (clean) FROM flying GROUP BY ALL"""
    assert_same_rows(
        [row[:3] for row in rows],
        run_duckdb_query(league, sql).fetchall(),
        tolerance=1e-12,
    )

    features = np.array([row[1:3] for row in rows])
    labels = np.array([row.style_no for row in rows])
    points = (features - features.mean(axis=0)) / features.std(axis=0)

    def compute_squared_distances(assignments):
        centroids = np.array(
            [
                points[assignments == cluster].mean(axis=0)
                for cluster in np.unique(assignments)
            ]
        )
        return ((points[:, None] - centroids) ** 2).sum(axis=2)

    rng = np.random.default_rng(0)
    best_inertia = np.inf
    for _ in range(300):
        assignments = (
            ((points[:, None] - rng.choice(points, 4)) ** 2).sum(axis=2).argmin(axis=1)
        )
        for _ in range(15):
            assignments = compute_squared_distances(assignments).argmin(axis=1)
        best_inertia = min(
            best_inertia, compute_squared_distances(assignments).min(axis=1).sum()
        )
    assert set(labels) == {0, 1, 2, 3}
    assert (compute_squared_distances(labels).argmin(axis=1) == labels).all()
    assert compute_squared_distances(labels).min(axis=1).sum() <= 1.05 * best_inertia


@pytest.mark.parametrize(
    "third_laps", [[100_000] * 3, [100_000, 100_000, 100_001, 106_000]]
)
def test_style_cluster_count_is_capped_at_distinct_point_count(
    spark, tmp_path, third_laps
):
    laps = [
        lap
        for driver, ms in enumerate(third_laps)
        for lap in tables.run(1, driver, [1, 100_000, ms])
    ]
    rows = styles.driver_style_clusters(
        spark, tables.write(tmp_path, lap_times=laps)
    ).collect()
    assert len(rows) == len(third_laps)
    assert {row.style_no for row in rows} == set(range(len(set(third_laps))))


def test_circuit_model_recovers_synthetic_affinities_including_unvisited_circuits(
    spark, tmp_path
):
    def affinity_ms(driver, circuit):
        return -400 if driver % 2 == circuit % 2 else 400

    rng = np.random.default_rng(0)
    # Every pair races on both circuit types; otherwise its affinity would be confounded with its baseline gap.
    visits = [
        (d, c)
        for d, c in itertools.product(range(0, 60, 2), range(12))
        if rng.random() < 0.7 or c < 2
    ]
    pairings = [
        (
            race,
            driver,
            driver + 1,
            200
            + affinity_ms(driver, circuit)
            - affinity_ms(driver + 1, circuit)
            + rng.normal(0, 50),
        )
        for race, (driver, circuit) in enumerate(visits)
    ]
    races = [
        {"race_id": race, "circuit_id": 10**10 + circuit}
        for race, (_, circuit) in enumerate(visits)
    ]
    root = write_pairing_tables(
        tmp_path / "in", [*pairings, (-1, 0, 1, 3_600_000)], [*races, {"race_id": -1}]
    )
    rows = circuits.circuit_affinity_model(spark, root, tmp_path).collect()
    assert sorted((row.driver_id, row.suit_rank) for row in rows) == list(
        itertools.product(range(60), range(1, 6))
    )
    assert all(
        affinity_ms(row.driver_id, row.circuit_id) < 0 and row.predicted_gap_ms < 0
        for row in rows
    )
    assert any(not row.visited and row.observed_gap_ms is None for row in rows)
    scorecard = load_table(spark, tmp_path, "circuit_affinity_scorecard").first()
    assert scorecard.model < 0.6 * scorecard.baseline


def test_circuit_model_predicts_near_zero_for_noise_and_reports_unclipped_gaps(
    spark, tmp_path
):
    rng = np.random.default_rng(1)
    visits = [
        (d, c, rng.normal(0, 600))
        for d, c in itertools.product(range(0, 120, 2), range(12))
    ]
    visits += [(200, 0, -30_000), (200, 1, 30_000)]
    root = write_pairing_tables(
        tmp_path,
        [
            (race, driver, driver + 1, gap)
            for race, (driver, _, gap) in enumerate(visits)
        ],
        [
            {"race_id": race, "circuit_id": circuit}
            for race, (_, circuit, _) in enumerate(visits)
        ],
    )
    rows = circuits.circuit_affinity_model(spark, root, best=12).collect()
    assert (
        np.mean([abs(row.predicted_gap_ms) for row in rows if row.driver_id < 200]) < 30
    )
    observed_gaps = [
        row.observed_gap_ms
        for row in sorted(rows)
        if row.driver_id == 200 and row.visited
    ]
    assert observed_gaps == pytest.approx([-30_000, 30_000])
