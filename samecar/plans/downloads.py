"""Jobs that process a raw download: a directory tree of CSV files."""

from __future__ import annotations

import logging
from dataclasses import asdict
from functools import partial, reduce
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from samecar.operators import deltas
from samecar.operators.cohorts import ClassifiedCohorts
from samecar.operators.trials import DEFAULT_SEED, DEFAULT_TRIALS
from samecar.plans import inputs
from samecar.plans.rankings import rank_members, report_unranked
from samecar.runtime import create_literal_df, materialize
from samecar.sources import csv_ingest, files
from samecar.sources.edges import EDGE_TABLE, load_edges, save_edges
from samecar.sources.lap_sheets import LAP_COLUMNS, validate_lines
from samecar.sources.ranking_files import export_ranking
from samecar.sources.schemas import SCHEMAS
from samecar.sources.tables import (
    has_table,
    load_raw_table,
    load_tables,
    save_table,
    table_path,
)

log = logging.getLogger(__name__)

SHEET_FOLDER = "dump/sheets/"
SEASON_RANKINGS = "season_rankings"


def ingest_csv_tree(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Recursively convert every `.csv` file under `folder` to a table at `<out>/<stem>.parquet`.

    Column types are inferred. Files whose tables are already complete are skipped and logged.

    Returns a catalogue with one row per stored column: `table_name`, `column_no`, `column_name`, `value_type`,
    `row_count` and `null_count`.
    """
    out = inputs.resolve_output_root(spark, out)
    table_names = [
        file.table_name
        for file in csv_ingest.ingest_directory(spark, folder, out)
        if file.is_stored
    ]
    descriptions = csv_ingest.run_concurrently(
        spark, partial(csv_ingest.describe_table, spark, out), table_names
    )
    return create_literal_df(
        spark, chain.from_iterable(descriptions), csv_ingest.CATALOGUE_SCHEMA
    )


def resume_csv_ingest(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Finish an ingest into `out` that was stopped. Only missing and half-written tables are written.

    Returns per file its `table_name`, the table's `row_count` and an `outcome`: 'converted', 'kept', 'shadowed'
    by a lower path with the same stem, or 'ignored' as no CSV file.
    """
    outcomes = csv_ingest.ingest_directory(spark, folder, out)
    row_counts = (
        load_raw_table(spark, out, file.table_name).select(
            F.lit(file.file_path), F.expr("count(*)")
        )
        for file in outcomes
        if file.is_stored
    )
    report = create_literal_df(
        spark,
        map(asdict, outcomes),
        "file_path string, table_name string, outcome string",
    )
    empty_counts = create_literal_df(spark, [], "file_path string, row_count bigint")
    return report.join(
        reduce(DataFrame.union, row_counts, empty_counts), "file_path", "left"
    )


def convert_results_csv(
    spark: SparkSession, path: str, out: str | None = None
) -> DataFrame:
    """Ingest one race or sprint results CSV into `out`, using an explicit schema instead of type inference.

    Fields are mapped by position. Values that cannot be cast become null, and time strings such as `+1.430`
    are preserved. The write is skipped if the table is already complete.

    Returns the stored rows with the `results` schema.
    """
    out = inputs.resolve_output_root(spark, out)
    csv_ingest.ingest_file(spark, path, out, SCHEMAS["results"])
    return load_raw_table(spark, out, csv_ingest.table_name(path))


def load_lap_sheets(
    spark: SparkSession, root: str, out: str | None = None, folder: str = SHEET_FOLDER
) -> DataFrame:
    """Validate and load hand-timed lap sheets from the raw `csv_files` and `csv_lines` tables.

    Each sheet under `folder` is parsed using its own header. Accepted laps are written to `sheet_laps`. All
    other lines are written to `sheet_quarantine` with their raw text for manual correction.

    Returns one row per line with a `verdict` ('accepted', 'repeat', 'bad_number', 'missing_value' or
    'bad_shape') and, for the first two verdicts, the parsed lap values.
    """
    in_folder = F.col("file_path").startswith(folder)
    headers, lines = (
        table.filter(in_folder)
        for table in load_tables(spark, root, "csv_files", "csv_lines")
    )
    validated_lines = materialize(validate_lines(headers, lines))
    out = inputs.resolve_output_root(spark, out)
    save_table(
        validated_lines.filter("verdict = 'accepted'").select(*LAP_COLUMNS),
        out,
        "sheet_laps",
    )
    save_table(
        validated_lines.filter("verdict != 'accepted'").drop(*LAP_COLUMNS),
        out,
        "sheet_quarantine",
    )
    return validated_lines.select("line_id", "verdict", *LAP_COLUMNS)


def rank_season_from_csv(
    spark: SparkSession,
    folder: str,
    out: str | None = None,
    trials: int = DEFAULT_TRIALS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Run the end-to-end pipeline from raw CSV files to a ranking of each series' current drivers.

    The stages are ingest, edge building, ranking (as in `rank_cohorts`) and export of one CSV file per series to
    `season_rankings`. Stages share data only through their outputs under `out`. A rerun skips completed stages,
    but repeats the ranking and export if `trials` or `seed` changed. Drivers who cannot be ranked are written
    to the `unranked_members` table.

    Returns one row per series and ranked driver with `season`, `driver_ref`, `cohort_size` and `mean_position`.
    """
    out = inputs.resolve_output_root(spark, out)
    csv_ingest.ingest_directory(spark, folder, out)
    results, lap_times, races, drivers = load_tables(
        spark, out, "results", "lap_times", "races", "drivers"
    )
    if _should_run_stage(EDGE_TABLE, has_table(spark, out, EDGE_TABLE)):
        save_edges(deltas.teammate_edges(deltas.race_deltas(results, lap_times)), out)
    settings = {"trials": trials, "seed": seed}
    if _should_run_stage(
        SEASON_RANKINGS, _load_ranking_settings(spark, out) == settings
    ):
        ranked_drivers = _rank_current_grids(results, races, drivers, out, trials, seed)
        save_table(
            ranked_drivers.withMetadata("mean_position", settings), out, SEASON_RANKINGS
        )
    ranking = load_raw_table(spark, out, SEASON_RANKINGS)
    export_path = f"{out}/{SEASON_RANKINGS}"
    if _should_run_stage(
        "export",
        files.get_last_write_time(spark, export_path)
        > files.get_last_write_time(spark, table_path(out, SEASON_RANKINGS)),
    ):
        export_ranking(ranking, export_path, "series_id", file_per_group=True)
    return ranking


def _load_ranking_settings(spark: SparkSession, out: str) -> dict | None:
    """Return the stored ranking's settings, if any. They are kept in column metadata to survive interrupted runs."""
    if not has_table(spark, out, SEASON_RANKINGS):
        return None
    return load_raw_table(spark, out, SEASON_RANKINGS).schema["mean_position"].metadata


def _rank_current_grids(
    results: DataFrame,
    races: DataFrame,
    drivers: DataFrame,
    out: str,
    trials: int,
    seed: int,
) -> DataFrame:
    """Rank the drivers in the latest season of each series, using the edge table under `out`."""
    latest_seasons = races.groupBy("series_id").agg(F.expr("max(season) AS season"))
    current_entries = results.join(
        races.join(latest_seasons, ["series_id", "season"]), "race_id"
    ).filter("driver_id IS NOT NULL")
    edges = load_edges(results.sparkSession, out)
    cohorts = ClassifiedCohorts.of(
        edges, current_entries.selectExpr("series_id AS cohort_id", "driver_id")
    )
    report_unranked(
        cohorts.unrankable().withColumnRenamed("cohort_id", "series_id"), out
    )
    return (
        rank_members(cohorts, drivers, trials, seed)
        .withColumnRenamed("cohort_id", "series_id")
        .join(
            latest_seasons.selectExpr("series_id", "try_cast(season AS int) AS season"),
            "series_id",
        )
        .select(
            "series_id",
            "driver_id",
            "season",
            "driver_ref",
            "cohort_size",
            "mean_position",
        )
    )


def _should_run_stage(stage: str, is_complete: bool) -> bool:
    log.info(
        "Skipping finished stage %s." if is_complete else "Running stage %s.", stage
    )
    return not is_complete
