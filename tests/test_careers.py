"""Tests for the gaps and careers plans on a synthetic championship, with expected values hand-computed for driver 1."""

import re
from datetime import date, timedelta

import pytest

from samecar.plans import careers, gaps
from tests import tables
from tests.support import assert_same_rows, get_physical_plan
from tests.tables import make_result_row, run

LAST_RACE_DATE = date(2024, 6, 1)
EARLIER = LAST_RACE_DATE - timedelta(730)
FIRST = LAST_RACE_DATE - timedelta(1460)
# (race, series, date, circuit). Races 3 and 4 have the same date, and race 9 is missing from this table.
RACES = [
    (2, 1, FIRST, 1),
    (1, 1, EARLIER, 2),
    (3, 1, LAST_RACE_DATE, 1),
    (4, None, LAST_RACE_DATE, None),
]
# (race, team, driver, lap times, grid, finishing order, points)
CARS = [
    (2, 10, 1, [100, 100], 1, 1, 10.0),
    (2, 10, 2, [104, 104], 2, 2, None),
    (1, 20, 1, [110], 0, 1, 5.0),
    (1, 20, 2, [104], 3, 1, 5.0),
    (1, 20, 3, [112], None, 3, 1.0),
    (1, 30, 4, [80], 1, 4, None),
    (3, 10, 1, [108], 2, 2, 2.0),
    (3, 10, 2, [100], 2, 1, 3.0),
    (4, 10, 1, [], 1, 1, 99.0),
    (9, 10, 1, [100], 1, 1, 0.0),
    (9, 10, 3, [103], 2, 2, 0.0),
    (3, None, 5, [50], 1, 1, None),
]
# (race, driver, laps, milliseconds, points), all in team 10
SPRINTS = [
    (3, 1, 4, 400, 1.0),
    (3, 2, 4, 414, None),
    (3, 2, 4, 1, 0.0),
    (9, 1, 2, 200, 8.0),
    (9, 6, 2, 190, 0.0),
]
SPRINTS += [(9, 3, 1, 90, 0.0), (9, 2, 2, None, 0.0)]


@pytest.fixture(scope="module")
def root(tmp_path_factory):
    results = [
        make_result_row(
            race,
            team,
            driver,
            len(lap_times),
            grid=grid,
            position_order=position,
            points=points,
        )
        for race, team, driver, lap_times, grid, position, points in CARS
    ]
    sprints = [
        make_result_row(race, 10, driver, laps, milliseconds=ms, points=points)
        for race, driver, laps, ms, points in SPRINTS
    ]
    return tables.write(
        tmp_path_factory.mktemp("championship"),
        results=[
            *results,
            *results,
            make_result_row(3, 10, 1, 1, grid=1, position_order=0),
        ],
        sprint_results=sprints * 2,
        lap_times=[
            lap
            for race, _, driver, lap_times, *_ in CARS
            for lap in run(race, driver, lap_times)
        ],
        races=[
            {
                "race_id": race,
                "series_id": series,
                "season": race_date.year,
                "race_date": race_date,
                "circuit_id": circuit,
            }
            for race, series, race_date, circuit in RACES
        ],
        circuits=[{"circuit_id": 1, "country": "Ruritania"}, {"circuit_id": 2}],
    )


def collect_first_driver_rows(df):
    return df.filter("driver_id = 1").drop("driver_id").collect()


def test_returning_to_a_team_starts_a_new_spell(spark, root):
    assert_same_rows(
        collect_first_driver_rows(careers.driver_team_spells(spark, root)),
        [
            (1, 10, FIRST, FIRST, 1, EARLIER),
            (2, 20, EARLIER, EARLIER, 1, LAST_RACE_DATE),
            (3, 10, LAST_RACE_DATE, LAST_RACE_DATE, 2, None),
        ],
    )


def test_driver_form_aggregates_all_rivals_in_race_date_order(spark, root):
    expected = [
        (2, 1, -4.0, -4.0, -4.0),
        (1, 2, 2.0, -1.0, -1.0),
        (3, 3, 8.0, 0.8, 0.8),
    ]
    assert_same_rows(
        collect_first_driver_rows(careers.driver_form(spark, root)), expected
    )


def test_driver_form_uses_five_race_rolling_window(spark, tmp_path):
    races = [{"race_id": race, "race_date": LAST_RACE_DATE} for race in range(6)]
    root = tables.write(
        tmp_path,
        **tables.make_pairing_tables(
            [(1, 2, 1, delta) for delta in (60, 0, 0, 0, 0, 30)]
        ),
        races=races
    )
    form_df = careers.driver_form(spark, root).filter("race_no >= 5")
    assert_same_rows(
        collect_first_driver_rows(form_df),
        [(4, 5, 0.0, 12.0, 12.0), (5, 6, 30.0, 6.0, 15.0)],
    )


def test_each_breakdown_dimension_sums_to_career_total(spark, root):
    expected = [
        ("career", "all", 4, 6, 1 / 6),
        ("constructor", "10", 3, 4, -0.75),
        ("constructor", "20", 1, 2, 2.0),
    ]
    expected += [
        ("season", "2020", 1, 2, -4.0),
        ("season", "2022", 1, 2, 2.0),
        ("season", "2024", 1, 1, 8.0),
    ]
    expected += [("season", "unknown", 1, 1, -3.0), ("country", "Ruritania", 2, 3, 0.0)]
    expected += [("country", "unknown", 2, 3, 1 / 3)]
    assert_same_rows(
        collect_first_driver_rows(careers.driver_delta_breakdown(spark, root)), expected
    )


def test_tied_points_share_rank_and_car_pace_excludes_null_teams(spark, root):
    assert_same_rows(
        careers.pace_versus_points(spark, root)
        .filter("season > 2020")
        .drop("series_id")
        .collect(),
        [
            (2022, 1, 5.0, 1, 2.0, 1.3),
            (2022, 2, 5.0, 1, -7.0, 1.3),
            (2022, 3, 1.0, 3, 5.0, 1.3),
            (2022, 4, 0.0, 4, None, 1.0),
            (2024, 1, 3.0, 1, 8.0, 1.0),
            (2024, 2, 3.0, 1, -8.0, 1.0),
            (2024, 5, 0.0, 3, None, None),
        ],
    )


def test_head_to_head_ignores_ties_pit_lane_starts_and_duplicate_entries(spark, root):
    assert_same_rows(
        collect_first_driver_rows(gaps.head_to_head(spark, root)),
        [(2, 3, 1, 1, 17.0, 8.0), (3, 2, 2, 1, 5.0, 1.0)],
    )


def test_sprint_deltas_require_equal_laps_and_non_null_times(spark, root):
    expected = [(2, 4, 4, -3.5, -1.0), (3, 2, 0, None, -2.5), (6, 0, 2, 5.0, 5.0)]
    assert_same_rows(
        collect_first_driver_rows(gaps.sprint_inclusive_deltas(spark, root)), expected
    )


def test_recency_weight_has_two_year_half_life(spark, root):
    expected = [
        (2, 2 / 4 + 1 / 2 + 1, (-8 / 4 + 6 / 2 + 8) / 2, LAST_RACE_DATE),
        (3, 0.5, -2.0, EARLIER),
    ]
    assert_same_rows(
        collect_first_driver_rows(gaps.recency_weighted_deltas(spark, root)), expected
    )


def test_season_deltas_include_previous_shared_season(spark, root):
    expected = [
        (2020, 2, 1, 2, -4.0, None, None),
        (2022, 2, 1, 1, 6.0, 2020, -4.0),
        (2024, 2, 1, 1, 8.0, 2022, 6.0),
    ]
    assert_same_rows(
        collect_first_driver_rows(gaps.season_deltas(spark, root)),
        [*expected, (2022, 3, 1, 1, -2.0, None, None)],
    )


def test_edge_standard_errors_and_extreme_race_tie_break(spark, root):
    residual_sum_of_squares = (-8 - 2 * 1.5) ** 2 + (6 - 1.5) ** 2 + (8 - 1.5) ** 2
    expected = [
        (2, 3, 1.5, (residual_sum_of_squares * 3 / 2) ** 0.5 / 4, 2),
        (3, 2, -2.5, 0.5, 9),
    ]
    assert_same_rows(
        collect_first_driver_rows(gaps.edge_standard_errors(spark, root)), expected
    )


def test_breakdown_partition_count_scales_with_entry_count(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(careers, "MOST_ENTRIES_PER_TASK", 2, raising=False)
    breakdown_df = careers.driver_delta_breakdown(
        spark, tables.write(tmp_path, **tables.make_pairing_tables([(1, 2, 5, 10)] * 9))
    )
    assert re.search(
        r"hashpartitioning\(race_id#\w+, driver_id#\w+, 9\)",
        get_physical_plan(breakdown_df),
    )
    totals_df = breakdown_df.filter("slice_kind = 'career'").drop(
        "slice_kind", "slice_value"
    )
    assert_same_rows(totals_df.collect(), [(1, 9, 45, 10.0), (2, 9, 45, -10.0)])
