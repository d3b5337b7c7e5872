"""Test the audits on inputs small enough to verify by hand. All people and data quality issues are synthetic."""

from datetime import date, datetime

from samecar.plans import audits
from tests import tables
from tests.support import assert_same_rows
from tests.tables import make_result_row, lap, run


def test_counts_missing_extra_and_duplicate_laps_separately(spark, tmp_path):
    declared_laps = [(1, 2), (1, 4), (2, 2), (3, 3), (4, None), (6, 0)]
    laps = [*run(1, 1, [90, 0, 90]), lap(1, 1, 0, None), *[lap(1, 1, 5, 90)] * 3]
    root = tables.write(
        tmp_path,
        results=[
            make_result_row(1, 1, driver, count) for driver, count in declared_laps
        ],
        lap_times=[
            *laps,
            *run(1, 2, [90, 90]),
            *run(1, 4, [90]),
            *run(1, 5, [90, None]),
        ],
    )
    assert_same_rows(
        audits.lap_coverage_audit(spark, root).drop("race_id").collect(),
        [
            (1, 4, 2, 2, 2, 2),
            (3, 3, 3, 0, 0, 1),
            (4, None, 0, 1, 0, None),
            (5, None, 0, 2, 0, None),
        ],
    )


def test_reports_most_severe_issue_per_conflicting_entry(spark, tmp_path):
    rows = [(1, 7, 3), (1, 8, None), (1, None, 5), (2, 7, 3), (2, None, 3), (5, 7, 3)]
    duplicate_rows = [make_result_row(1, 7, 3, None), make_result_row(1, 7, 4, 3)]
    results = [
        make_result_row(1, team, driver, laps) for driver, team, laps in rows
    ] + duplicate_rows * 2
    assert_same_rows(
        audits.entry_conflict_audit(spark, tables.write(tmp_path, results=results))
        .drop("race_id")
        .collect(),
        [
            (1, "several_teams", 3, 3, 2, 3, 5),
            (2, "entered_again", 2, 2, 1, 3, 3),
            (3, "incomplete", 2, 1, 1, None, None),
            (4, "copied", 2, 1, 1, 3, 3),
        ],
    )


def test_counts_orphan_rows_and_distinct_keys_excluding_nulls(spark, tmp_path):
    root = tables.write(
        tmp_path,
        races=[{"race_id": 1, "circuit_id": 9}, {"race_id": 2}],
        drivers=tables.make_driver_rows([1]),
        statuses=[{"status_id": 1}],
        results=[
            make_result_row(1, 1, 1, 1, status_id=1),
            make_result_row(1, 1, 2, 1),
            *[make_result_row(3, 1, 3, 1, status_id=2)] * 2,
        ],
        lap_times=run(9, 1, [90, 90]),
    )
    assert_same_rows(
        audits.orphan_key_audit(spark, root).collect(),
        [
            ("lap_times", "race_id", 2, 0, 2, 1),
            ("lap_times", "driver_id", 2, 0, 0, 0),
            ("results", "race_id", 4, 0, 2, 1),
            ("results", "driver_id", 4, 0, 3, 2),
            ("results", "status_id", 4, 1, 2, 1),
            *(
                ("sprint_results", key, 0, 0, 0, 0)
                for key in ("race_id", "driver_id", "status_id")
            ),
            ("races", "circuit_id", 2, 1, 1, 1),
        ],
    )


def test_parses_lap_time_strings_strictly(spark, tmp_path):
    invalid_cases = [
        (text, "unreadable", 90_000, None)
        for text in ("", "1:60.000", "100:30.000", "1:30.00", "١:30.000")
    ]
    invalid_cases += [
        (" 1:02:03.456 ", "restorable", -1, 3_723_456),
        ("1:30.000", "restorable", None, 90_000),
    ]
    invalid_cases += [
        ("0:00.000", "mismatch", None, 0),
        ("1:30.001", "mismatch", 90_000, 90_001),
    ]
    valid_cases = [
        ("1:30.000", None, 90_000, None),
        (None, None, None, None),
        ("0:00.000", None, 0, None),
    ]
    laps = [
        lap(1, 1, lap_number, ms, time_text=text)
        for lap_number, (text, _, ms, _) in enumerate(invalid_cases + valid_cases)
    ]
    audit_df = audits.clock_text_audit(
        spark, tables.write(tmp_path, lap_times=laps * 2)
    )
    assert_same_rows(
        audit_df.collect(),
        [
            (1, 1, lap_number, *case[1:])
            for lap_number, case in enumerate(invalid_cases)
        ],
    )


def test_matches_duplicate_drivers_on_normalized_name_and_non_null_dob(spark, tmp_path):
    shared_dob = date(1990, 1, 1)
    drivers = [
        ("Zoé", shared_dob),
        (" ZOE ", shared_dob),
        ("zoé", shared_dob),
        ("Zoé", date(1991, 1, 1)),
        *[("Zoé", None)] * 2,
    ]
    rows = [
        {"driver_id": n, "forename": name, "surname": "Åse", "dob": dob}
        for n, (name, dob) in enumerate(drivers)
    ]
    root = tables.write(
        tmp_path,
        drivers=rows,
        results=[
            make_result_row(1, 1, 1, 1),
            make_result_row(1, 2, 1, 1),
            make_result_row(2, None, 1, 1),
        ],
    )
    assert_same_rows(
        audits.duplicate_driver_records(spark, root).collect(),
        [(0, 0, 3, 0), (1, 0, 3, 2), (2, 0, 3, 0)],
    )


def test_attributes_lost_laps_to_first_result_with_fewest_laps(spark, tmp_path):
    # (team, driver, laps, status)
    rows = [
        (1, 1, 2, 1),
        (1, 2, 2, 2),
        (1, 3, 9, 2),
        (1, 3, 5, 2),
        (2, 4, 0, 404),
        (2, 5, 6, 1),
        (2, 6, None, 1),
    ]
    rows += [
        (3, 7, 1, 1),
        (3, 7, 8, 1),
        (4, 8, 5, 1),
        (4, 9, 5, 1),
        (5, 10, 3, None),
        (5, 11, 4, 1),
    ]
    root = tables.write(
        tmp_path,
        results=[
            make_result_row(1, team, driver, laps, status_id=status)
            for team, driver, laps, status in rows
        ]
        * 2,
        statuses=[
            {"status_id": 1, "status_text": "Engine"},
            {"status_id": 2, "status_text": "Crash"},
        ],
    )
    assert_same_rows(
        audits.laps_lost_by_status(spark, root).collect(),
        [("Engine", 1, 7, 0), ("unknown", 2, 7, 1)],
    )


def test_feed_delay_cumulative_share_reaches_one_per_season(spark, tmp_path):
    log_times = [(1, datetime(2024, 3, day, 23)) for day in (9, 10, 10, 13)] + [
        (1, None),
        (2, datetime(2024, 3, 1)),
    ]
    root = tables.write(
        tmp_path,
        races=[{"race_id": 1, "season": 2024, "race_date": date(2024, 3, 10)}],
        lap_times=[
            lap(race, 1, lap_number, 90, logged_at=logged_at)
            for lap_number, (race, logged_at) in enumerate(log_times)
        ],
    )
    assert_same_rows(
        audits.feed_delay_profile(spark, root).collect(),
        [(2024, 0, 3, 0.75), (2024, 3, 1, 1.0)],
    )
