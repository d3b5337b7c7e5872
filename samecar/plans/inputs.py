"""Load the derived inputs shared by most jobs."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from samecar.operators import deltas
from samecar.operators.cohorts import ClassifiedCohorts
from samecar.operators.lookup import resolve_requests
from samecar.runtime import new_scratch_path, new_temp_path
from samecar.sources.edges import EDGE_TABLE, has_edges, load_edges, save_edges
from samecar.sources.tables import load_table, load_tables

log = logging.getLogger(__name__)


def resolve_output_root(spark: SparkSession, out: str | None) -> str:
    """Return `out` if provided, otherwise a new path in the shared scratch directory."""
    return str(out) if out else new_scratch_path(spark, "output")


def load_race_deltas(spark: SparkSession, root: str) -> DataFrame:
    """Return the time delta between teammates in each race."""
    return deltas.race_deltas(*load_tables(spark, root, "results", "lap_times"))


def load_dated_deltas(spark: SparkSession, root: str) -> DataFrame:
    """Inner join the race deltas to `races`, adding `series_id`, `season`, `circuit_id` and `race_date`."""
    races = load_table(spark, root, "races").select(
        "race_id", "series_id", "season", "circuit_id", "race_date"
    )
    return load_race_deltas(spark, root).join(races, "race_id")


def edges(spark: SparkSession, root: str, read_once: bool = False) -> DataFrame:
    """Load or build the teammate edges. All graph jobs use this function so that their results are consistent.

    The edge table under `root` takes precedence if it exists. Otherwise the edges are built from the laps for
    this run only, and written to scratch storage for reuse unless `read_once` is set.
    """
    if has_edges(spark, root):
        log.info("Reading the stored table %s instead of the laps.", EDGE_TABLE)
        return load_edges(spark, root)
    computed_edges = deltas.teammate_edges(load_race_deltas(spark, root))
    if read_once:
        return computed_edges
    save_edges(computed_edges, temp_path := new_temp_path(spark))
    return load_edges(spark, temp_path)


def requests(spark: SparkSession, root: str) -> DataFrame:
    """Return the `pair_requests` table as (`request_id`, `from_id`, `to_id`, `depth`)."""
    return resolve_requests(*load_tables(spark, root, "pair_requests", "drivers"))


def cohorts(spark: SparkSession, root: str) -> ClassifiedCohorts:
    """Load the `cohorts` table and classify its members by their connectivity in the teammate graph."""
    return ClassifiedCohorts.of(edges(spark, root), load_table(spark, root, "cohorts"))


def get_latest_season(races: DataFrame) -> int | None:
    """Return the latest season, or None if there are no races."""
    return races.agg(F.max("season")).first()[0]
