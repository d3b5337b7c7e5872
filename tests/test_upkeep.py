from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException

from samecar.plans import comparisons, gaps, inputs, streams, upkeep, upkeep_sql
from samecar.sources import commits, pruning, stores
from samecar.sources.commits import AppendTable, KeyedTable
from samecar.sources.edges import LAP_FEED, EdgeTableConflictError, load_edges
from samecar.sources.tables import MissingTableError
from tests import tables
from tests.support import (
    assert_same_rows,
    get_file_mtimes,
    make_df,
    add_reverse_edges,
    get_physical_plan,
    run_duckdb_query,
)
from tests.tables import make_correction_row, make_result_row, run


def test_keyed_table_is_consistent_after_failed_write_and_compaction(
    spark, tmp_path, monkeypatch
):
    def open_table():
        return KeyedTable(spark, tmp_path, "scores", ["id"])

    def make_scores(*rows):
        return make_df(spark, rows, "id int, score int")

    monkeypatch.setattr(commits, "COMPACT_AFTER", 2)
    with pytest.raises(MissingTableError):
        open_table().read()
    open_table().upsert(make_scores((1, 10), (2, 20), (3, 30)), "first")
    with pytest.raises(PySparkException):
        open_table().upsert(
            make_scores((1, 0)).selectExpr("id", "int(1 / score) AS score"), "second"
        )
    (tmp_path / "scores" / "0000000002-second").mkdir(exist_ok=True)
    (tmp_path / "scores" / "0000000002-second" / "part-0.parquet").write_bytes(b"PAR1")
    assert open_table().labels() == ["first"]
    assert_same_rows(open_table().read().collect(), [(1, 10), (2, 20), (3, 30)])

    open_table().upsert(
        make_scores((1, None), (2, -1), (4, 40)), "second", delete_where="score < 0"
    )
    open_table().upsert(make_scores((4, 41)), "third")
    open_table().upsert(make_scores((5, 50)), "fourth")
    assert open_table().labels() == ["first", "second", "third", "compacted", "fourth"]
    assert_same_rows(
        open_table().read().collect(), [(1, None), (3, 30), (4, 41), (5, 50)]
    )
    assert_same_rows(
        open_table()
        .read(matching=make_scores((2, 0), (4, 0), (4, 1)).select("id"))
        .collect(),
        [(4, 41)],
    )
    assert open_table().read(matching=make_scores().select("id")).collect() == []
    monkeypatch.setattr(pruning, "MOST_LISTED_VALUES", 2)
    assert_same_rows(
        open_table()
        .read(matching=make_scores((2, 0), (3, 0), (4, 0)).select("id"))
        .collect(),
        [(3, 30), (4, 41)],
    )


def test_append_is_idempotent_per_label(spark, tmp_path):
    table = AppendTable(spark, tmp_path, "log")
    for label, value in [("a", 1), ("b", 2), ("b", 2)]:
        table.append(make_df(spark, [(value,)], "value int"), label)
    assert_same_rows(table.read().collect(), [(1,), (2,)])
    with pytest.raises(ValueError, match="label"):
        table.append(table.read(), "../elsewhere")


def test_merge_ignores_late_arriving_stale_corrections(spark, tmp_path):
    laps = run(1, 1, [100, 100, 100]) * 2
    newer = [
        make_correction_row(1, 1, 1, 1, 5, day=9, voided=True),
        make_correction_row(2, 1, 1, 2, None, day=9),
    ]
    older = [
        make_correction_row(8, 1, 1, 1, 7, day=2),
        make_correction_row(9, 1, 1, 2, 7, day=None),
        make_correction_row(3, 1, 1, 4, 7, day=None),
    ]
    for batch_id, corrections in enumerate([newer, older, newer + older]):
        root = tables.write(
            tmp_path / str(batch_id), lap_times=laps, lap_corrections=corrections
        )
        merged_rows = upkeep.merge_lap_corrections(
            spark, root, tmp_path / "out"
        ).collect()
        assert_same_rows(
            merged_rows,
            [(1, 1, 2, None, 2), (1, 1, 3, 100, None), (1, 1, 4, 7, 3)][
                : 3 if batch_id else 2
            ],
        )


def test_refresh_applies_updates_inserts_and_deletes_idempotently(spark, tmp_path):
    root = tables.write(
        tmp_path / "in",
        results=[make_result_row(1, driver // 2, driver, 1) for driver in range(8)],
        lap_times=[
            lap for driver in range(7) for lap in run(1, driver, [100 + driver])
        ],
        lap_corrections=[
            make_correction_row(1, 1, 2, 1, 90, day=1),
            make_correction_row(2, 1, 4, 1, 0, day=1, voided=True),
            make_correction_row(3, 1, 7, 1, 99, day=1),
        ],
    )
    first_result = (
        upkeep.refresh_corrected_deltas(spark, root, tmp_path)
        .filter("driver_id < rival_id")
        .collect()
    )
    assert_same_rows(
        first_result,
        [
            (0, 1, "same", 1, -1.0, 1, -1.0),
            (2, 3, "changed", 1, -1.0, 1, -13.0),
            (4, 5, "removed", 1, -1.0, None, None),
            (6, 7, "added", None, None, 1, 7.0),
        ],
    )
    second_result = (
        upkeep.refresh_corrected_deltas(spark, root, tmp_path)
        .filter("driver_id < rival_id")
        .collect()
    )
    assert_same_rows(
        second_result,
        [
            (*row[:2], "same", *row[5:], *row[5:])
            for row in first_result
            if row.new_laps
        ],
    )


def test_season_append_is_incremental_and_idempotent(spark, tmp_path):
    races = [{"race_id": season, "season": season} for season in (2022, 2023, 2024)]
    lineups = {2022: (1, 2), 2023: (1, 3), 2024: (1, 2), 404: (1, 2)}
    results = [
        make_result_row(race, 1, driver, 2)
        for race, pair in lineups.items()
        for driver in pair
    ]
    laps = [
        lap
        for race, pair in lineups.items()
        for driver in pair
        for lap in run(race, driver, [race * driver] * 2)
    ]
    output_dir = tmp_path / "out"
    initial_root = tables.write(
        tmp_path / "old", races=races[:2], results=results, lap_times=laps
    )
    upkeep.append_season_deltas(spark, initial_root, output_dir)

    new_laps = [lap for lap in laps if lap["race_id"] == 2024]
    incremental_root = tables.write(
        tmp_path / "new", races=races, results=results, lap_times=new_laps
    )
    full_root = tables.write(
        tmp_path / "all", races=races, results=results, lap_times=laps
    )
    expected = run_duckdb_query(full_root, upkeep_sql.APPEND_SEASON_DELTAS).fetchall()
    assert_same_rows(
        upkeep.append_season_deltas(spark, incremental_root, output_dir).collect(),
        expected,
    )
    mtimes_before = get_file_mtimes(output_dir)
    assert_same_rows(
        upkeep.append_season_deltas(spark, incremental_root, output_dir).collect(),
        expected,
    )
    assert get_file_mtimes(output_dir) == mtimes_before
    assert_same_rows(
        inputs.edges(spark, output_dir).collect(), [row[:4] for row in expected]
    )


def write_seasons(root, seasons, **extra_tables):
    """Write one two-lap race per season between the same two drivers, with driver 1 faster by 1 ms per lap."""
    return tables.write(
        root,
        races=[{"race_id": season, "season": season} for season in seasons],
        results=[
            make_result_row(season, 1, driver, 2)
            for season in seasons
            for driver in (1, 2)
        ],
        lap_times=[
            lap
            for season in seasons
            for driver in (1, 2)
            for lap in run(season, driver, [100 + driver] * 2)
        ],
        **extra_tables,
    )


def test_backfills_skipped_and_late_arriving_seasons(spark, tmp_path):
    batches = [
        ([2019, 2021, 2022], 6),
        ([2019, 2021, 2022, 2023, 2024], 10),
        (range(2019, 2025), 12),
    ]
    for batch_id, (seasons, lap_count) in enumerate(batches):
        result_df = upkeep.append_season_deltas(
            spark, write_seasons(tmp_path / str(batch_id), seasons), tmp_path
        )
        assert_same_rows(
            result_df.collect(), [(1, 2, lap_count, -1.0, 2), (2, 1, lap_count, 1.0, 2)]
        )


@pytest.mark.parametrize(
    "first_job", [gaps.build_teammate_deltas, upkeep.refresh_corrected_deltas]
)
def test_incremental_jobs_reject_edge_table_written_by_another_job(
    spark, tmp_path, first_job
):
    root = write_seasons(tmp_path, [2024])
    first_job(spark, root, root)
    with pytest.raises(EdgeTableConflictError, match="cannot follow seasons"):
        upkeep.append_season_deltas(spark, root, root)
    (tmp_path / "lap_times").mkdir()
    with pytest.raises(EdgeTableConflictError, match="cannot follow lap_feed"):
        streams.stream_teammate_deltas(spark, root, root, root)
    assert_same_rows(
        load_edges(spark, root).collect(), add_reverse_edges([(1, 2, 2, -1)])
    )


def test_reading_partially_written_edge_table_raises(spark, tmp_path):
    root = write_seasons(tmp_path, [2024])
    gaps.build_teammate_deltas(spark, root, root)
    (tmp_path / "teammate_lap_deltas.parquet" / "_SUCCESS").unlink()
    with pytest.raises(MissingTableError, match="half-written"):
        comparisons.compare_two(spark, root, "d1", "d2")


def make_race_deltas(race_ids_df, delta_ms):
    """Build one ten-lap race delta per ID, assigned to one of 100 driver pairs."""
    pair_exprs = "id % 100 AS driver_id", "100 + id % 100 AS rival_id"
    return race_ids_df.selectExpr(
        "id AS race_id",
        "1L AS constructor_id",
        *pair_exprs,
        f"{delta_ms}L AS delta_ms",
        "10L AS laps",
    )


def test_revising_one_race_does_not_scan_or_reaggregate_other_races(
    spark, tmp_path, monkeypatch, settings
):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    edge_store = stores.RevisableEdges(spark, tmp_path, LAP_FEED)
    edge_store.revise(make_race_deltas(spark.range(1000), 5), "history")
    monkeypatch.setattr(
        stores,
        "materialize_counted",
        materialize_spy := Mock(wraps=stores.materialize_counted),
    )
    monkeypatch.setattr(stores, "pooled", aggregate_spy := Mock(wraps=stores.pooled))
    edge_store.revise(make_race_deltas(spark.range(307, 308), 55), "change")
    assert "EqualTo(race_id,307)" in get_physical_plan(
        materialize_spy.call_args.args[0]
    )
    assert "In(driver_id, [107,7])" in get_physical_plan(
        aggregate_spy.call_args.args[0]
    )
    assert aggregate_spy.call_args.args[0].count() == 4
    assert_same_rows(
        edge_store.read().filter("abs(delta_ms) != 50").collect(),
        [(7, 107, 100, 100), (107, 7, 100, -100)],
    )


def test_revision_interrupted_between_commits_is_applied_exactly_once(
    spark, tmp_path, monkeypatch
):
    def open_edge_store():
        return stores.RevisableEdges(spark, tmp_path, LAP_FEED)

    open_edge_store().revise(make_race_deltas(spark.range(2), 5), "first")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(stores, "pooled", Mock(side_effect=InterruptedError))
        open_edge_store().revise(make_race_deltas(spark.range(1), 6), "second")
    open_edge_store().revise(make_race_deltas(spark.range(1, 2), 7), "third")
    assert_same_rows(
        open_edge_store().read().filter("delta_ms > 0").collect(),
        [(0, 100, 10, 6), (1, 101, 10, 7)],
    )
