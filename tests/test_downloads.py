"""Tests for CSV ingestion. All CSV lines, including the malformed ones, are synthetic."""

import shutil
from datetime import date
from decimal import Decimal

import pytest

from samecar import cli
from samecar.plans import downloads, downloads_sql, gaps, inputs
from samecar.sources import csv_ingest
from samecar.sources.tables import MissingTableError, load_table
from tests import tables
from tests.support import assert_same_rows, get_file_mtimes, run_duckdb_query


def write_file_tree(directory, files):
    for path, lines in files.items():
        (directory / path).parent.mkdir(parents=True, exist_ok=True)
        (directory / path).write_text("\n".join(lines) + "\n", encoding="utf-8")
    return str(directory)


def test_read_csv_infers_schema_from_all_rows_and_preserves_strings(spark, tmp_path):
    lines = [
        "id,huge,lat,day,almost day,clock,the.name,mixed,blank",
        '+1,99999999999999999999,-2,"2024-02-29",2023-02-29,1:02:03.456,"Ávila, ""El Rápido""",2024-01-01,',
        '"-2",1,1.5e3,\\N,2023-02-28,12:00:00, padded ,7,\\N,surplus',
        "",
        '3,,"",2001-01-01',
        '3,,"",2001-01-01',
    ]
    df = csv_ingest.read_csv(
        spark, f"{write_file_tree(tmp_path, {'t.csv': lines})}/t.csv"
    )
    expected_types = ["bigint", "decimal(38,0)", "double", "date", *["string"] * 5]
    assert df.dtypes == list(zip(lines[0].split(","), expected_types))
    expected_strings = (
        "2023-02-29",
        "1:02:03.456",
        'Ávila, "El Rápido"',
        "2024-01-01",
        None,
    )
    assert [tuple(row) for row in df.collect()] == [
        (1, Decimal(10**20 - 1), -2.0, date(2024, 2, 29), *expected_strings),
        (-2, Decimal(1), 1500.0, None, "2023-02-28", "12:00:00", " padded ", "7", None),
        *[(3, None, None, date(2001, 1, 1), *[None] * 5)] * 2,
    ]


CSV_FILE_TREE = {
    "b/deep/er/laps.csv": ["lap,ms", "1,90000", "2,\\N"],
    "a/status.csv": ["id", "1"],
    "b/status.csv": ["id,other", "1,2", "3,4"],
    "only header [1] 100%.csv": ["x,y"],
    "_hidden/_notes.csv": ["note", "#1"],
    "LOUD.CSV": ["x", "1"],
    "laps.csv.bak": ["x", "1"],
}


def test_ingest_csv_tree_creates_one_table_per_file_stem(spark, tmp_path):
    assert_same_rows(
        downloads.ingest_csv_tree(
            spark, write_file_tree(tmp_path / "tree", CSV_FILE_TREE), tmp_path / "out"
        ).collect(),
        [
            ("laps", 1, "lap", "integer", 2, 0),
            ("laps", 2, "ms", "integer", 2, 1),
            ("status", 1, "id", "integer", 1, 0),
            ("only header [1] 100%", 1, "x", "string", 0, 0),
            ("only header [1] 100%", 2, "y", "string", 0, 0),
            ("_notes", 1, "note", "string", 1, 0),
        ],
    )


@pytest.mark.parametrize(
    ("lines", "catalogue", "rows"),
    [
        (
            ["id,Id,", "1,x"],
            [("id", "integer", 0), ("Id", "string", 0), ("", "string", 1)],
            [(1, "x", None)],
        ),
        (["n", "9" * 40, "-7"], [("n", "integer", 0)], [("9" * 40,), ("-7",)]),
        (["n", "9" * 40, "0.5"], [("n", "double", 0)], [(1e40,), (0.5,)]),
        (
            ["a,b", " ", "", "a,b"],
            [("a", "string", 0), ("b", "string", 1)],
            [(" ", None), ("a", "b")],
        ),
    ],
    ids=[
        "clashing headers",
        "forty digits",
        "forty digits and a fraction",
        "a space and a repeated header",
    ],
)
def test_ingest_reports_source_schema_and_preserves_values(
    spark, tmp_path, lines, catalogue, rows
):
    catalogue_df = downloads.ingest_csv_tree(
        spark, write_file_tree(tmp_path / "tree", {"t.csv": lines}), tmp_path
    )
    assert [
        (row.column_name, row.value_type, row.null_count)
        for row in catalogue_df.collect()
    ] == catalogue
    assert [tuple(row) for row in load_table(spark, tmp_path, "t").collect()] == rows


def test_multi_partition_read_drops_only_the_header(spark, tmp_path, settings):
    settings({"spark.sql.files.maxPartitionBytes": "1000"})
    df = csv_ingest.read_csv(
        spark,
        f"{write_file_tree(tmp_path, {'t.csv': ['n', *map(str, range(2000))]})}/t.csv",
    )
    assert sorted(row.n for row in df.collect()) == list(range(2000))


def test_interrupted_ingest_resumes_without_rewriting_completed_tables(spark, tmp_path):
    input_dir = write_file_tree(tmp_path / "tree", CSV_FILE_TREE)
    output_dir = tmp_path / "out"
    csv_ingest.ingest_file(spark, f"{input_dir}/b/deep/er/laps.csv", output_dir)
    shutil.copytree(
        output_dir / "laps.parquet",
        output_dir / "status.parquet",
        ignore=shutil.ignore_patterns("*SUCCESS*"),
    )
    mtimes_before = get_file_mtimes(output_dir / "laps.parquet")
    assert_same_rows(
        downloads.resume_csv_ingest(spark, input_dir, output_dir).collect(),
        [
            ("b/deep/er/laps.csv", "laps", "kept", 2),
            ("a/status.csv", "status", "converted", 1),
            ("b/status.csv", "status", "shadowed", None),
            ("only header [1] 100%.csv", "only header [1] 100%", "converted", 0),
            ("_hidden/_notes.csv", "_notes", "converted", 1),
            ("LOUD.CSV", None, "ignored", None),
            ("laps.csv.bak", None, "ignored", None),
        ],
    )
    assert get_file_mtimes(output_dir / "laps.parquet") == mtimes_before
    assert "converted" not in {
        file.outcome
        for file in csv_ingest.ingest_directory(spark, input_dir, output_dir)
    }


def test_invalid_input_paths_raise_errors(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no folder"):
        downloads.ingest_csv_tree(spark, f"{tmp_path}/nowhere")
    with pytest.raises(ValueError, match="does not end in .csv"):
        downloads.convert_results_csv(spark, f"{tmp_path}/results.csv.bak")
    with pytest.raises(MissingTableError, match="'results'"):
        downloads.rank_season_from_csv(spark, str(tmp_path))


def test_convert_results_csv_preserves_time_strings_and_nulls_invalid_values(
    spark, tmp_path
):
    lines = [
        "any,header",
        '1,2,3,\\N,2.5,x,9999999999,"07",1,0.5,3,"+1.430",,2,"0:58.900",1,extra',
        "",
        "4,5",
    ]
    df = downloads.convert_results_csv(
        spark, f"{write_file_tree(tmp_path, {'sprints.csv': lines})}/sprints.csv"
    )
    expected_first_row = (
        1,
        2,
        3,
        None,
        None,
        None,
        None,
        "07",
        1,
        0.5,
        3,
        "+1.430",
        None,
        2,
        "0:58.900",
        1,
    )
    assert_same_rows(df.collect(), [expected_first_row, (4, 5, *[None] * 14)])


def test_load_lap_sheets_assigns_first_matching_validation_status(spark, tmp_path):
    long_remark = 'long, "quoted" ' * 5000
    headers = {
        "dump/sheets/a.csv": "raceId,driverId,lap,milliseconds,remark",
        "dump/sheets/b.csv": "lap,milliseconds,driverId,raceId",
        "dump/sheets/c.csv": "raceId,driverId,lap",
        "dump/elsewhere.csv": "raceId,driverId,lap,milliseconds",
    }
    cases = [
        (
            "a",
            '1,2,3,900,"{}"'.format(long_remark.replace('"', '""')),
            ("accepted", 1, 2, 3, 900, long_remark),
        ),
        ("b", '003,"901",2,1', ("repeat", 1, 2, 3, 901, None)),
        ("a", '1,2,4,900,"open', "bad_shape"),
        ("a", "1,2,4,900", "bad_shape"),
        ("b", "4,x,2,1,", "bad_shape"),
        ("a", "1,\\N,x,900,", "missing_value"),
        ("b", '4,"",2,1', "missing_value"),
        ("c", "1,2,4", "missing_value"),
        *(
            ("b", f"4,{number},2,1", "bad_number")
            for number in ("000", "-1", "+1", " 1", "1.0", "٣", "1" * 19)
        ),
        ("a", "1,2,4,900, ", ("accepted", 1, 2, 4, 900, " ")),
    ]
    lines = [(f"dump/sheets/{sheet}.csv", text) for sheet, text, _ in cases]
    lines += [("dump/sheets/a.csv", ""), ("dump/elsewhere.csv", "9,9,9,9")]
    root = tables.write(
        tmp_path / "in",
        csv_files=[
            {"file_path": path, "header_line": header}
            for path, header in headers.items()
        ],
        csv_lines=[
            {"line_id": i, "file_path": path, "line_text": text}
            for i, (path, text) in enumerate(lines)
        ],
    )
    expected = [
        (i, *((outcome, *[None] * 5) if isinstance(outcome, str) else outcome))
        for i, (_, _, outcome) in enumerate(cases)
    ]
    assert_same_rows(
        downloads.load_lap_sheets(spark, root, tmp_path).collect(), expected
    )
    assert_same_rows(
        run_duckdb_query(root, downloads_sql.LOAD_LAP_SHEETS).fetchall(), expected
    )
    accepted_rows = [row[2:] for row in expected if row[1] == "accepted"]
    assert_same_rows(load_table(spark, tmp_path, "sheet_laps").collect(), accepted_rows)
    assert_same_rows(
        load_table(spark, tmp_path, "sheet_quarantine").collect(),
        [(i, *lines[i], status) for i, status, *_ in expected if status != "accepted"],
    )


def test_cli_ranks_season_from_csv_and_rerun_skips_completed_stages(
    spark, tmp_path, capsys
):
    results = [
        "1,1,1,1",
        "1,2,1,1",
        "2,2,1,1",
        "2,3,1,1.0",
        "2,1,2,1",
        "2,4,3,1",
        "2,junk,3,1",
        "2,3,1,0.5",
        "3,5,1,1",
    ]
    laps = ["1,1,1,95", "1,2,1,90", "2,2,1,90", "2,3,1,93"]
    input_dir = write_file_tree(
        tmp_path / "download",
        {
            "races.csv": [
                "raceId,seriesId,year",
                "1,7,2023",
                "2,7,2024",
                "3,\\N,2025",
                "4,7,later",
            ],
            "results.csv": ["raceId,driverId,constructorId,laps", *results],
            "timing/lap_times.csv": ["raceId,driverId,lap,milliseconds", *laps],
            "drivers.csv": [
                "driverId,driverRef",
                "1,slow",
                '2,"quick, very"',
                "2,rapid",
            ],
        },
    )
    output_dir = tmp_path / "out"
    cli.main(
        [
            "rank_season_from_csv",
            input_dir,
            "--out",
            str(output_dir),
            "--trials",
            "500",
        ],
        spark,
    )
    (ranking_file,) = (output_dir / "season_rankings" / "series_id=7").glob("*.csv")
    assert ranking_file.read_text().splitlines() == [
        "driverRef,meanPosition",
        '"quick, very",0.0',
        ",1.0",
        "slow,2.0",
    ]
    assert_same_rows(
        load_table(spark, output_dir, "unranked_members").collect(),
        [(7, 4, "no_teammates")],
    )

    mtimes_before = get_file_mtimes(output_dir)
    expected = [
        (7, 2, 2024, "quick, very", 3, 0.0),
        (7, 3, 2024, None, 3, 1.0),
        (7, 1, 2024, "slow", 3, 2.0),
    ]
    assert_same_rows(
        downloads.rank_season_from_csv(
            spark, input_dir, output_dir, trials=500
        ).collect(),
        expected,
    )
    assert get_file_mtimes(output_dir) == mtimes_before
    for overrides in {"trials": 500, "seed": 1}, {"trials": 7, "seed": 1}:
        mtimes_before = get_file_mtimes(output_dir)
        assert_same_rows(
            downloads.rank_season_from_csv(
                spark, input_dir, output_dir, **overrides
            ).collect(),
            expected,
        )
        rewritten_outputs = {
            path.relative_to(output_dir).parts[0]
            for path, _ in get_file_mtimes(output_dir).items() - mtimes_before.items()
        }
        assert rewritten_outputs == {
            "season_rankings.parquet",
            "season_rankings",
            "unranked_members.parquet",
        }

    capsys.readouterr()
    cli.main(["compare_two", str(output_dir), "slow", "rapid", "--depth", "0"], spark)
    assert "|compared|5.0" in capsys.readouterr().out


def test_cli_ingests_builds_and_ranks_single_series_in_separate_steps(spark, tmp_path):
    input_dir = write_file_tree(
        tmp_path / "download",
        {
            "races.csv": [
                "raceId,year,circuitId,date",
                '1,2023,4,"2023-03-05"',
                "2,2024,4,postponed",
            ],
            "results.csv": [
                "raceId,driverId,constructorId,laps",
                "1,1,1,1",
                "1,2,1,1",
                "2,2,1,1",
                "2,3,1,1",
            ],
            "lap_times.csv": [
                "raceId,driverId,lap,milliseconds",
                "1,1,1,95",
                "1,2,1,90",
                "2,2,1,90",
                "2,3,1,93",
            ],
            "drivers.csv": ["driverId,driverRef", "1,slow", "2,quick", "3,steady"],
        },
    )
    root = str(tmp_path / "tables")
    cli.main(["ingest_csv_tree", input_dir, "--out", root], spark)
    with pytest.raises(MissingTableError, match="teammate_lap_deltas"):
        cli.main(["rank_drivers", root, "1,3"], spark)
    cli.main(["build_teammate_deltas", root, "--out", root], spark)
    cli.main(["rank_drivers", root, "1,3,404", "--out", root], spark)

    (ranking_file,) = (tmp_path / "tables" / "cohort_rankings").glob("*.csv")
    assert ranking_file.read_text().splitlines() == [
        "driverRef,meanPosition",
        "steady,0.0",
        "slow,1.0",
    ]
    assert all(
        "teammate_lap_deltas" in path for path in inputs.edges(spark, root).inputFiles()
    )
    season_deltas_df = (
        gaps.season_deltas(spark, root)
        .filter("driver_id = 2")
        .select("season", "rival_id", "delta_per_lap")
    )
    assert_same_rows(season_deltas_df.collect(), [(2023, 1, -5.0), (2024, 3, -3.0)])
    races_df = load_table(spark, root, "races").select(
        "race_id", "series_id", "race_date"
    )
    assert_same_rows(races_df.collect(), [(1, 1, date(2023, 3, 5)), (2, 1, None)])
