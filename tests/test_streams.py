"""Test streaming jobs on out-of-order edge-case rows, with a restart between micro-batches and an injected failure."""

import random
import statistics
from collections import defaultdict
from functools import partial
from unittest.mock import Mock

import pytest
from pyspark.errors import StreamingQueryException

from samecar.plans import gaps_sql, streams
from samecar.sources.edges import load_edges
from samecar.streaming import feeds, monitors, teammates
from tests import tables
from tests.support import assert_same_rows, run_duckdb_query

ROWS = tables.make_edge_case_rows()
LAPS = {
    (row["race_id"], row["driver_id"], row["lap"]): row["milliseconds"]
    for row in ROWS["lap_times"]
}
TIMED_LAPS = {key: ms for key, ms in LAPS.items() if key[2] >= 1 and (ms or 0) > 0}


def group_by_key(items, key_fn):
    groups = defaultdict(list)
    for item in items:
        groups[key_fn(item)].append(item)
    return groups.items()


@pytest.fixture(scope="module")
def root(tmp_path_factory):
    return tables.write(tmp_path_factory.mktemp("static"), **ROWS)


@pytest.fixture
def replay(tmp_path, monkeypatch):
    """Return a function that runs a job over two micro-batches. The second fails once, after writing its rows."""
    pending_failures = ["batch-1"]

    def start_with_failure(changes, out, name, store, interval):
        def write_then_fail(batch_df, label):
            store(batch_df, label)
            if label in pending_failures:
                raise RuntimeError(f"Planned crash in {pending_failures.pop()}")

        return feeds.start(changes, out, name, write_then_fail, interval)

    def run_job(job, *table_names):
        input_dir = str(tmp_path / "inbox")
        output_dir = str(tmp_path / "out")

        def write_input_batch(batch_id):
            for name in table_names:
                shuffled_rows = random.Random(1).sample(ROWS[name], len(ROWS[name]))
                tables.write_file(
                    tmp_path / "inbox" / name / f"{batch_id}.parquet",
                    name,
                    shuffled_rows[batch_id::2],
                )

        write_input_batch(0)
        job(input_dir, output_dir)
        write_input_batch(1)
        with pytest.raises(StreamingQueryException, match="Planned crash"):
            job(input_dir, output_dir)
        return job(input_dir, output_dir).collect()

    monkeypatch.setattr(monitors, "start", start_with_failure)
    monkeypatch.setattr(teammates, "start", start_with_failure)
    return run_job


def test_ingests_each_lap_exactly_once(spark, replay):
    expected = []
    for race, keys in group_by_key(LAPS, lambda key: key[0]):
        valid_keys = [key for key in keys if key in TIMED_LAPS]
        drivers = {key[1] for key in valid_keys}
        expected.append(
            (
                race,
                len(valid_keys),
                len(keys) - len(valid_keys),
                len(drivers),
                sum(map(TIMED_LAPS.get, valid_keys)),
            )
        )
    assert_same_rows(
        replay(partial(streams.stream_lap_ingest, spark), "lap_times"), expected
    )
    assert all(spark.conf.get(key, None) is None for key in feeds.STATE_SETTINGS)


def test_late_rows_update_window_aggregates(spark, replay):
    def get_window_key(row):
        return row["race_id"], row["logged_at"].replace(
            minute=row["logged_at"].minute // 10 * 10
        )

    expected = []
    for key, rows in group_by_key(
        (row for row in ROWS["lap_times"] if row["logged_at"]), get_window_key
    ):
        valid_durations = [
            row["milliseconds"] for row in rows if (row["milliseconds"] or 0) > 0
        ]
        mean = statistics.fmean(valid_durations) if valid_durations else None
        expected.append(
            (
                *key,
                len(rows),
                len(rows) - len(valid_durations),
                min(valid_durations, default=None),
                mean,
            )
        )
    assert_same_rows(
        replay(partial(streams.stream_feed_windows, spark), "lap_times"), expected
    )


def test_emits_one_alert_per_slow_lap(spark, replay):
    expected = []
    for (race, driver, lap), milliseconds in TIMED_LAPS.items():
        previous_durations = [
            TIMED_LAPS.get((race, driver, lap - lag)) for lag in (1, 2, 3)
        ]
        if all(previous_durations) and milliseconds > 1.25 * statistics.median(
            previous_durations
        ):
            expected.append(
                (race, driver, lap, milliseconds, statistics.median(previous_durations))
            )
    assert expected
    assert_same_rows(
        replay(partial(streams.stream_pace_alerts, spark), "lap_times"), expected
    )


def test_running_query_alerts_in_batch_that_completes_four_lap_window_across_blocks(
    spark, tmp_path
):
    durations = {13: 100, 14: 100, 15: 90, 16: 110, 17: 126}
    batches = [([17, 14], 0), ([16, 17], 0), ([15], 1), ([17, 15, 13], 1)]
    (tmp_path / "lap_times").mkdir()
    query = monitors.alert_on_pace(
        feeds.read_feed(spark, tmp_path, "lap_times"), tmp_path, "100 milliseconds"
    )
    try:
        for batch_id, (laps, alert_count) in enumerate(batches):
            tables.write_file(
                tmp_path / "upload",
                "lap_times",
                [tables.lap(1, 2, lap, durations[lap]) for lap in laps],
            )
            (tmp_path / "upload").rename(tmp_path / "lap_times" / f"{batch_id}.parquet")
            query.processAllAvailable()
            assert_same_rows(
                monitors.pace_alerts(spark, tmp_path).read().collect(),
                [(1, 2, 17, 126, 100)] * alert_count,
            )
    finally:
        query.stop()


def test_keeps_latest_correction_per_lap(spark, replay):
    expected = []
    for key, rows in group_by_key(
        ROWS["lap_corrections"],
        lambda row: (row["race_id"], row["driver_id"], row["lap"]),
    ):
        latest = max(
            rows,
            key=lambda row: (
                row["issued_at"].day if row["issued_at"] else 0,
                row["correction_id"],
            ),
        )
        voided = bool(latest["voided"])
        correction_count = len({row["correction_id"] for row in rows})
        expected.append(
            (
                *key,
                latest["correction_id"],
                voided,
                None if voided else latest["milliseconds"],
                correction_count,
            )
        )
    assert_same_rows(
        replay(partial(streams.stream_lap_corrections, spark), "lap_corrections"),
        expected,
    )


def test_streaming_edges_match_batch_build(spark, root, replay, tmp_path):
    expected = run_duckdb_query(root, gaps_sql.BUILD_TEAMMATE_DELTAS).fetchall()
    assert_same_rows(
        replay(partial(streams.stream_teammate_deltas, spark, root), "lap_times"),
        expected,
    )
    assert_same_rows(load_edges(spark, tmp_path / "out").collect(), expected)


def test_final_live_gaps_match_batch_lap_gaps(spark, root, replay):
    expected = [
        (*key, len(laps), max(laps)[3], max(laps)[5], sum(lap[4] < 0 for lap in laps))
        for key, laps in group_by_key(
            run_duckdb_query(root, gaps_sql.MATCHED_LAP_GAPS).fetchall(),
            lambda lap: lap[:3],
        )
    ]
    assert_same_rows(
        replay(partial(streams.stream_live_gaps, spark, root), "lap_times"), expected
    )


def test_team_readiness_combines_result_and_lap_streams(spark, replay):
    team_results = (row for row in ROWS["results"] if row["constructor_id"] is not None)
    expected = []
    for (race, team), rows in group_by_key(
        team_results, lambda row: (row["race_id"], row["constructor_id"])
    ):
        drivers = {row["driver_id"] for row in rows}
        lap_cap = min(
            (row["laps"] for row in rows if row["laps"] is not None), default=None
        )
        laps = range(1, (lap_cap or 0) + 1)
        complete_count = sum(
            bool(laps) and all((race, driver, lap) in TIMED_LAPS for lap in laps)
            for driver in drivers
        )
        expected.append(
            (
                race,
                team,
                len(drivers),
                lap_cap,
                complete_count,
                complete_count == len(drivers) >= 2,
            )
        )
    assert {row[-1] for row in expected} == {True, False}
    assert_same_rows(
        replay(partial(streams.stream_team_readiness, spark), "results", "lap_times"),
        expected,
    )


def test_lap_ingest_uses_bitmaps_and_is_exactly_once_after_failure_between_table_writes(
    spark, tmp_path, monkeypatch
):
    keys = [(1, 2, lap) for lap in range(-1, 129)] + [
        (0, 0, 1),
        (None, 0, 1),
        (0, None, 1),
        (0, 0, None),
    ]
    input_dir = tmp_path / "inbox"
    output_dir = tmp_path / "out"

    def ingest_batch(batch_id, lap_keys):
        tables.write_file(
            input_dir / "lap_times" / f"{batch_id}.parquet",
            "lap_times",
            [tables.lap(*k, 90) for k in lap_keys],
        )
        streams.stream_lap_ingest(spark, input_dir, output_dir)

    ingest_batch(0, keys[::2])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="Planned crash"
    ):
        patch.setattr(
            monitors.KeyedTable,
            "upsert",
            Mock(side_effect=RuntimeError("Planned crash")),
        )
        ingest_batch(1, keys[::3] * 2)
    ingest_batch(2, keys)
    streams.stream_lap_ingest(spark, input_dir, output_dir)
    stored_df = (
        monitors.accepted_laps(spark, output_dir)
        .read()
        .union(monitors.rejected_laps(spark, output_dir).read())
    )
    assert_same_rows(stored_df.select("race_id", "driver_id", "lap").collect(), keys)
    assert (
        monitors.KeyedTable(spark, output_dir, "landed_laps", monitors.LAP_SET)
        .read()
        .count()
        == 7
    )
