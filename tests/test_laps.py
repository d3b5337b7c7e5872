"""Tests for lap-level jobs, using races small enough to verify by hand."""

from samecar.operators.laps import deduplicate_laps
from samecar.plans import audits, gaps, incidents
from tests import tables
from tests.support import assert_same_rows, make_df

# Laps 4 and 5 are run under caution. Driver 1 pits on lap 2; the caution masks driver 2's pit stop on lap 4.
LAP_TIMES_BY_DRIVER = {
    1: [110, 125, 100, 140, 150, 100, 100, 100],
    2: [110, 101, 101, 165, 150, 101, 101, 101],
    3: [110, 102, 102, 140, 150, 102, 130, 102],
    4: [110, 103, 103, 140, 150, 103, 103, 128],
}


def write_race(root):
    return tables.write(
        root,
        results=[
            tables.make_result_row(1, (driver + 1) // 2, driver, 8)
            for driver in LAP_TIMES_BY_DRIVER
        ],
        lap_times=[
            lap
            for driver, durations in LAP_TIMES_BY_DRIVER.items()
            for lap in tables.run(1, driver, durations)
        ],
    )


def test_deduplicate_laps_handles_boundary_lap_numbers_and_durations(spark):
    lap_numbers = [-(2**31), -17, -16, -1, 0, 1, 16, 17, 2**31 - 1]
    laps = [
        (1, driver, lap_number, ms)
        for driver, ms in enumerate([None, -5, 0, 2**62])
        for lap_number in lap_numbers
    ]
    duplicated_df = make_df(
        spark, laps * 3, "race_id long, driver_id long, lap int, milliseconds long"
    ).repartition(3)
    assert_same_rows(deduplicate_laps(duplicated_df).collect(), laps)


def test_distinguishes_caution_periods_from_pit_stops(spark, tmp_path):
    root = write_race(tmp_path)
    assert_same_rows(
        incidents.neutralised_periods(spark, root).collect(), [(1, 4, 5, 8, 150 / 103)]
    )
    assert_same_rows(
        incidents.pit_stop_laps(spark, root).collect(),
        [(1, 1, 2, 25), (1, 3, 7, 28), (1, 4, 8, 25)],
    )


def test_same_strategy_deltas_require_equal_pit_stop_counts(spark, tmp_path):
    deltas_df = gaps.same_strategy_deltas(spark, write_race(tmp_path)).filter(
        "driver_id < rival_id"
    )
    assert_same_rows(
        deltas_df.collect(), [(1, 2, 8, -5 / 8, 0, None), (3, 4, 8, -2 / 8, 8, -2 / 8)]
    )


def test_single_missing_lap_is_derived_from_total_race_time(spark, tmp_path):
    driver_laps = {
        1: [100, 101, 102],
        2: [100, None, 102],
        3: [100],
        4: [100, 101, 99],
        5: [200, 0, 200],
        6: [],
    }
    root = tables.write(
        tmp_path,
        results=[
            tables.make_result_row(1, 1, driver, 3, milliseconds=303)
            for driver in driver_laps
        ]
        * 2,
        lap_times=[
            lap
            for driver, durations in driver_laps.items()
            for lap in tables.run(1, driver, durations)
        ]
        * 2,
    )
    assert_same_rows(
        audits.result_time_audit(spark, root).drop("result_id", "race_id").collect(),
        [
            (2, "restorable", 1, 101, 2),
            (3, "incomplete", 2, 203, None),
            (4, "mismatch", 0, 3, None),
            (5, "mismatch", 1, -97, None),
        ],
    )


def test_pit_stop_audit_reconciles_logged_stops_with_lap_times(spark, tmp_path):
    logged_stops = [
        tables.lap(1, 1, 2, 24),
        tables.lap(1, 1, 2, 24),
        tables.lap(1, 2, 4, None),
        tables.lap(1, 3, 8, 26),
    ]
    root = tables.write(
        tmp_path / "logged", write_race(tmp_path), pit_stops=logged_stops
    )
    assert_same_rows(
        incidents.pit_stop_audit(spark, root).drop("race_id").collect(),
        [
            (1, 2, "confirmed", 24, 25),
            (2, 4, "unseen", None, None),
            (3, 7, "booked_late", None, 28),
            (3, 8, "booked_late", 26, None),
            (4, 8, "unlogged", None, 25),
        ],
    )


def test_traffic_spell_requires_three_consecutive_close_laps_behind_same_car(
    spark, tmp_path
):
    driver_laps = {
        1: [79_500, *[80_000] * 19],
        # Exactly one second behind driver 1, except on lap 4, where the gap is 1 ms larger.
        2: [80_500, 80_000, 80_000, 80_001, 79_999, *[80_000] * 15],
        # Tied with driver 2 until lap 4, whose time is missing.
        3: [80_500, 80_000, 80_000, None, 160_000, *[80_000] * 15],
        # Within the gap threshold for only two laps.
        4: [80_600, 80_000, 99_000],
    }
    root = tables.write(
        tmp_path,
        results=[
            tables.make_result_row(1, team, driver, 20)
            for team, driver in [(7, 1), (7, 2), (None, 2), (None, 3)]
        ],
        lap_times=[
            lap
            for driver, durations in driver_laps.items()
            for lap in tables.run(1, driver, durations)
        ]
        * 2,
    )
    expected = [
        (1, 2, 1, 3, 1, 1000.0, True),
        (1, 2, 5, 20, 1, 1000.0, True),
        (1, 3, 1, 3, 2, 0.0, False),
    ]
    assert_same_rows(incidents.traffic_spells(spark, root).collect(), expected)
