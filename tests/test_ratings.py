"""Compare the distributed rating models with dense linear algebra and plain Python reference implementations."""

from collections import defaultdict
from unittest.mock import Mock

import numpy as np
import pytest
from samecar.plans import gaps_sql, inputs_sql, ratings
from samecar.runtime import materialize_measured
from tests import tables
from tests.support import assert_same_rows, run_duckdb_query


@pytest.fixture(scope="module")
def wins(league):
    """Return the sorted driver IDs and a matrix whose [i, j] entry counts driver i's wins over driver j."""
    duels = run_duckdb_query(
        league, f"SELECT driver_id, rival_id, delta_ms FROM ({gaps_sql.RACE_DELTAS})"
    ).fetchall()
    drivers = sorted({duel[0] for duel in duels})
    counts = np.zeros((len(drivers), len(drivers)), int)
    for driver, rival, delta in duels:
        counts[drivers.index(driver), drivers.index(rival)] += delta < 0
    return drivers, counts


def add_win_loss_counts(wins, scores):
    drivers, counts = wins
    return zip(
        drivers,
        scores.tolist(),
        counts.sum(axis=1).tolist(),
        counts.sum(axis=0).tolist(),
    )


def solve_ridge(terms, penalty):
    """Solve a weighted ridge regression over (coefficients by variable, weight, target) terms."""
    variables = list(
        {variable for coefficients, _, _ in terms for variable in coefficients}
    )
    design = np.array(
        [
            [coefficients.get(variable, 0) for variable in variables]
            for coefficients, _, _ in terms
        ]
    )
    weighted_transpose = design.T * [weight for _, weight, _ in terms]
    targets = [target for _, _, target in terms]
    solution = np.linalg.solve(
        weighted_transpose @ design + penalty * np.eye(len(variables)),
        weighted_transpose @ targets,
    )
    return dict(zip(variables, solution.tolist()))


def test_least_squares_ratings(spark, league):
    edges = run_duckdb_query(league, gaps_sql.BUILD_TEAMMATE_DELTAS).fetchall()
    offsets = solve_ridge(
        [({a: 1, b: -1}, laps, delta) for a, b, laps, delta in edges if a < b],
        penalty=10,
    )
    expected = [
        (d, 90_000 + offset, sum(e[2] for e in edges if e[0] == d))
        for d, offset in offsets.items()
    ]
    assert_same_rows(ratings.least_squares_ratings(spark, league).collect(), expected)


def test_driver_car_effects(spark, league):
    observations = run_duckdb_query(
        league,
        f"""WITH {inputs_sql.COMPARABLE_TIMES}, {inputs_sql.TIMED_LAPS},
        clean AS (FROM timed WHERE lap >= 2
                  QUALIFY 100 * milliseconds <= 107 * min(milliseconds) OVER (PARTITION BY race_id, driver_id)),
        runs AS (SELECT race_id, driver_id, 100 * ln(avg(milliseconds)) AS pace FROM clean GROUP BY ALL)
        SELECT driver_id, constructor_id, season, pace - avg(pace) OVER (PARTITION BY race_id)
        FROM entries JOIN runs USING (race_id, driver_id) JOIN races USING (race_id) WHERE series_id IS NOT NULL""",
    ).fetchall()
    effects = solve_ridge(
        [({row[0]: 1, row[1:3]: 1}, 1, row[3]) for row in observations], penalty=1
    )
    keys = [row[:3] for row in observations]
    expected = [
        (*key, keys.count(key), 100 + effects[key[0]], 100 + effects[key[1:]])
        for key in set(keys)
    ]
    assert_same_rows(ratings.driver_car_effects(spark, league).collect(), expected)


def test_dominance_scores(spark, league, wins):
    losses = wins[1].T
    size = len(losses)
    total_losses = losses.sum(axis=1, keepdims=True)
    transition_matrix = np.where(
        total_losses > 0,
        0.85 * losses / np.maximum(total_losses, 1) + 0.15 / size,
        1 / size,
    )
    scores = np.ones(size) @ np.linalg.matrix_power(transition_matrix, 500)
    assert_same_rows(
        ratings.dominance_scores(spark, league).collect(),
        add_win_loss_counts(wins, scores),
    )


def test_duel_strengths(spark, league, wins):
    counts, strength = wins[1], np.ones(len(wins[0]))
    for _ in range(20_000):
        denominator = ((counts + counts.T) / (strength[:, None] + strength)).sum(
            axis=1
        ) + 2 / (strength + 1)
        strength = (counts.sum(axis=1) + 1) / denominator
    assert_same_rows(
        ratings.duel_strengths(spark, league).collect(),
        add_win_loss_counts(wins, strength),
    )


def test_season_elo_ratings(spark, league):
    sql = f"SELECT season, driver_id, rival_id, delta_ms FROM ({gaps_sql.RACE_DELTAS}) JOIN races USING (race_id)"
    duels = run_duckdb_query(league, sql).fetchall()
    rating, expected = defaultdict(lambda: 1500.0), []
    for season in sorted({duel[0] for duel in duels}):
        residuals_by_driver = defaultdict(list)
        for _, driver, rival, delta in (duel for duel in duels if duel[0] == season):
            score = 1 if delta < 0 else 0.5 if delta == 0 else 0
            residuals_by_driver[driver].append(
                score - 1 / (1 + 10 ** ((rating[rival] - rating[driver]) / 400))
            )
        for driver, residuals in residuals_by_driver.items():
            expected.append(
                (
                    driver,
                    season,
                    len(residuals),
                    rating[driver],
                    rating[driver] + 16 * sum(residuals),
                )
            )
            rating[driver] = expected[-1][-1]
    assert_same_rows(ratings.season_elo_ratings(spark, league).collect(), expected)


def test_solver_receives_distinct_bigint_ids_for_drivers_and_cars(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        ratings, "fit_differences", fit_spy := Mock(wraps=ratings.fit_differences)
    )
    races = [{"race_id": race, "series_id": 1, "season": race} for race in (0, 1)]
    root = tables.write(
        tmp_path,
        **tables.make_pairing_tables([(0, 1, 3, 50), (0, 1, 3, 50)]),
        races=races,
    )
    assert ratings.driver_car_effects(spark, root).count() == 4
    variables_df = fit_spy.call_args.args[0].select("a", "b")
    assert variables_df.dtypes == [("a", "bigint"), ("b", "bigint")]
    assert len({variable for row in variables_df.collect() for variable in row}) == 4
