"""Write input tables for tests. All people, races and remarks are synthetic test data."""

import itertools
import random
from datetime import date, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

_RESULTS = """result_id int64, race_id int64, driver_id int64, constructor_id int64, car_number int32, grid int32,
    finish_position int32, position_text string, position_order int32, points double, laps int32, time_text string,
    milliseconds int64, fastest_lap int32, fastest_lap_time string, status_id int64"""
_COLUMNS = {
    "lap_times": """race_id int64, driver_id int64, lap int32, track_position int32, time_text string,
        milliseconds int64, logged_at timestamp[us]""",
    "results": _RESULTS,
    "sprint_results": _RESULTS,
    "drivers": "driver_id int64, driver_ref string, forename string, surname string, dob date32",
    "races": "race_id int64, series_id int64, season int32, circuit_id int64, race_date date32",
    "circuits": "circuit_id int64, country string",
    "statuses": "status_id int64, status_text string",
    "cohorts": "cohort_id int64, driver_id int64",
    "pair_requests": "request_id int64, from_ref string, to_ref string, additional_depth int32",
    "lap_corrections": """correction_id int64, race_id int64, driver_id int64, lap int32, milliseconds int64,
        voided bool, issued_at timestamp[us], reason string""",
    "pit_stops": "race_id int64, driver_id int64, lap int32, milliseconds int64",
    "csv_files": "file_path string, header_line string",
    "csv_lines": "line_id int64, file_path string, line_text string",
}
SCHEMAS = {
    name: pa.schema([tuple(column.split()) for column in ddl.split(",")])
    for name, ddl in _COLUMNS.items()
}


def write_file(path, table_name, rows):
    """Write dict rows to Parquet using the schema of `table_name`; missing columns default to null."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), SCHEMAS[table_name]), path)


def write(root, base=None, **rows_by_table):
    """Write every table under `root`, appending the given rows to those read from `base`, if provided."""
    for table_name in SCHEMAS:
        base_rows = (
            pq.read_table(f"{base}/{table_name}.parquet").to_pylist() if base else []
        )
        write_file(
            root / f"{table_name}.parquet",
            table_name,
            [*base_rows, *rows_by_table.get(table_name, [])],
        )
    return str(root)


_result_ids = itertools.count(7 * 10**12)


def make_result_row(race, team, driver, laps, **overrides):
    row = {
        "result_id": next(_result_ids),
        "race_id": race,
        "constructor_id": team,
        "driver_id": driver,
    }
    return {**row, "laps": laps, "position_order": 1, **overrides}


def lap(race, driver, lap_number, milliseconds, **overrides):
    return {
        "race_id": race,
        "driver_id": driver,
        "lap": lap_number,
        "milliseconds": milliseconds,
        **overrides,
    }


def run(race, driver, durations):
    return [
        lap(race, driver, lap_number, milliseconds)
        for lap_number, milliseconds in enumerate(durations, 1)
    ]


def make_correction_row(
    correction_id, race, driver, lap_number, milliseconds, day, voided=None
):
    issued_at = day and datetime(2024, 1, day)
    return lap(
        race,
        driver,
        lap_number,
        milliseconds,
        correction_id=correction_id,
        voided=voided,
        issued_at=issued_at,
    )


def make_pairing_tables(pairings):
    """Build `results` and `lap_times` rows with one race per (driver, rival, laps, gap per lap), numbered from 0."""
    entries = [
        (race, d, laps, ms)
        for race, (a, b, laps, gap) in enumerate(pairings)
        for d, ms in ((a, gap), (b, 0))
    ]
    return {
        "results": [
            make_result_row(race, 1, driver, laps) for race, driver, laps, _ in entries
        ],
        "lap_times": [
            row
            for race, driver, laps, ms in entries
            for row in run(race, driver, [90_000 + ms] * laps)
        ],
    }


def make_driver_rows(driver_ids):
    """Build `drivers` rows for the given ids, with `driver_ref` set to d<id>."""
    return [{"driver_id": driver, "driver_ref": f"d{driver}"} for driver in driver_ids]


def cohorts(members_by_cohort):
    return [
        {"cohort_id": cohort, "driver_id": d}
        for cohort, members in members_by_cohort.items()
        for d in members
    ]


def requests(pairs, additional_depth=None):
    """Build `pair_requests` rows, numbered from 0, for pairs of drivers created by `make_driver_rows`."""
    ref_pairs = ({"from_ref": f"d{a}", "to_ref": f"d{b}"} for a, b in pairs)
    return [
        {"request_id": i, "additional_depth": additional_depth, **refs}
        for i, refs in enumerate(ref_pairs)
    ]


def make_edge_case_rows(seed=5):
    """Generate a small extra championship with nulls, duplicates, ties, gaps, orphan keys and ids beyond 32 bits."""
    rng = random.Random(seed)
    choice = rng.choice
    driver_ids = [-3, *range(5 * 10**9, 5 * 10**9 + 17)]
    race_ids = range(6 * 10**9, 6 * 10**9 + 14)
    rows = {table_name: [] for table_name in SCHEMAS}

    for i, driver in enumerate(driver_ids[:-2]):
        rows["drivers"].append(
            {
                "driver_id": driver,
                "driver_ref": [
                    None,
                    "",
                    "twin",
                    "twin",
                    "Twin",
                    " twin",
                    "twín",
                    *map(str, driver_ids),
                ][i],
                "forename": choice(["Zoé", " ZOE ", "zoé", None]),
                "surname": choice(["Åkerlund", "akerlund"]),
                "dob": choice([date(1990, 5, 1), date(2001, 2, 28), None]),
            }
        )
    for race in race_ids[:-1]:
        season = choice([2011, 2023, 2024])
        foreign_keys = {
            "series_id": choice([None, 77, 77]),
            "circuit_id": choice([None, 1, 2, 10**10]),
        }
        rows["races"].append(
            {
                "race_id": race,
                "season": season,
                "race_date": date(season, choice([3, 9]), 1),
                **foreign_keys,
            }
        )

    time_texts = [None, "", "1:30.000", " 1:30.010 ", "0:00.000"]
    time_texts += ["1:60.000", "100:30.000", "01:02:03.456", "1:30.00\n"]
    for race in race_ids:
        race_laps = choice([3, 8, 8, 64, 130])
        for driver in rng.sample(driver_ids[:13] if race % 4 else driver_ids[13:], 5):
            for table_name in ("results", "sprint_results"):
                for _ in range(choice([0, 1, 1, 1, 1, 2])):
                    team = choice([901, 901, 902, 902, None])
                    row = make_result_row(
                        race, team, driver, choice([*[race_laps] * 12, 2, 0, -1, None])
                    )
                    row.update(
                        grid=choice([None, 0, 1, 2, 3]),
                        points=choice([None, 0.0, 0.1, 0.2, 10.0]),
                    )
                    row.update(
                        position_order=choice([1, 2]),
                        status_id=choice([None, 1, 3, 10**10]),
                    )
                    rows[table_name] += [
                        {**row, "milliseconds": choice([None, 400_000, 401_500])}
                    ] * choice([1, 1, 2])
            for i in range(choice([-17, 0, 1, 1]), race_laps + choice([-1, 1, 1, 2])):
                duration = choice(
                    [
                        *[90_000, 90_010, 96_300, 96_301] * 20,
                        112_500,
                        140_000,
                        None,
                        0,
                        -1,
                    ]
                )
                logged_at = choice(
                    [None, datetime(2024, 3, 1) + timedelta(minutes=5 * i)]
                )
                row = lap(
                    race,
                    driver,
                    i,
                    duration,
                    time_text=choice(time_texts),
                    logged_at=logged_at,
                )
                rows["lap_times"] += [row] * choice([0, 2, 3, *[1] * 60])
            for _ in range(choice([0, 1, 6])):
                correction_args = (
                    choice([1, 2, 200]),
                    choice([None, 91_000]),
                    choice([None, 1, 2]),
                    choice([None, False, True]),
                )
                row = make_correction_row(
                    rng.randrange(10**9, 10**15), race, driver, *correction_args
                )
                rows["lap_corrections"] += [row] * choice([1, 2])

    refs = [driver["driver_ref"] for driver in rows["drivers"]] + ["nobody"]
    for i in range(60):
        request = {
            "from_ref": choice(refs),
            "to_ref": choice(refs),
            "additional_depth": choice([None, -2, 0, 1, 2, 5]),
        }
        rows["pair_requests"].append({"request_id": 10**10 + i, **request})
    for i, size in enumerate([1, 2, 2, 4, 4, 7, 25]):
        members = rng.choices([*driver_ids, 1, 2, 10**11], k=size)
        rows["cohorts"] += [
            {"cohort_id": 10**10 + i, "driver_id": member} for member in members
        ]
    rows["cohorts"].append({"cohort_id": -1, "driver_id": 10**11})
    return rows
