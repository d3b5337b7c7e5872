"""Idempotent jobs that incrementally update the stored tables as corrections and new seasons arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from samecar.keys import PAIR_KEYS
from samecar.operators.deltas import per_lap
from samecar.plans import inputs
from samecar.runtime import create_literal_df
from samecar.sources.edges import EDGE_SCHEMA
from samecar.sources.stores import (
    LapStoreEdges,
    IncrementalSeasonEdges,
    LapStore,
    diff_edge_totals,
)
from samecar.sources.tables import load_tables


def merge_lap_corrections(
    spark: SparkSession, root: str, out: str | None = None
) -> DataFrame:
    """Maintain the official version of every lap in the `corrected_laps` table under `out`.

    The first run loads the table from `lap_times`. Each run then merges `lap_corrections`, where the latest
    correction for a lap updates, inserts or voids it. The merge is idempotent and independent of the order in
    which corrections arrive.

    Returns one row per non-voided lap, with `milliseconds` and the applied `correction_id`, if any.
    """
    lap_times, corrections = load_tables(spark, root, "lap_times", "lap_corrections")
    lap_store = LapStore(spark, inputs.resolve_output_root(spark, out))
    lap_store.load(lap_times)
    lap_store.merge(corrections)
    return lap_store.read()


def refresh_corrected_deltas(
    spark: SparkSession, root: str, out: str | None = None
) -> DataFrame:
    """Propagate steward corrections to the edges stored under `out`, recomputing only the affected teams.

    The first run builds the edges from the deduplicated, uncorrected laps, replacing any previously built table.

    Returns one row per ordered pair, with this run's `outcome` ('added', 'removed', 'changed' or 'same') and the
    old and new lap count and delta per lap.
    """
    results, lap_times, corrections = load_tables(
        spark, root, "results", "lap_times", "lap_corrections"
    )
    edge_store = LapStoreEdges(spark, inputs.resolve_output_root(spark, out))
    edge_store.load(results, lap_times)
    old_edges = edge_store.read()
    edge_store.correct(results, corrections)
    return diff_edge_totals(old_edges, edge_store.read()).selectExpr(
        *PAIR_KEYS,
        "outcome",
        "old_laps",
        "old_delta_ms / old_laps AS old_delta_per_lap",
        "new_laps",
        "new_delta_ms / new_laps AS new_delta_per_lap",
    )


def append_season_deltas(
    spark: SparkSession, root: str, out: str | None = None
) -> DataFrame:
    """Add the seasons in `races` that are missing from the edges under `out`. Run once the latest season is complete.

    The table tracks which seasons are loaded, so their laps are not needed again and a rerun is a no-op.

    Returns one row per ordered pair, with `laps`, `delta_per_lap` and `added_laps` (laps from the latest season).
    """
    results, lap_times, races = load_tables(
        spark, root, "results", "lap_times", "races"
    )
    edge_store = IncrementalSeasonEdges(spark, inputs.resolve_output_root(spark, out))
    seasons = sorted(races.agg(F.collect_set("season")).first()[0])
    for first_season, last_season in edge_store.missing_spans(
        seasons[:-1]
    ) + edge_store.missing_spans(seasons[-1:]):
        edge_store.deliver(first_season, last_season, results, lap_times, races)
    if edge_store.is_empty():
        return create_literal_df(spark, [], f"{EDGE_SCHEMA}, added_laps bigint")
    added_laps = F.when(
        F.col("newest.season").isin(seasons[-1:]), F.col("newest.laps")
    ).otherwise(0)
    return per_lap(edge_store.read()).select(
        *PAIR_KEYS, "laps", "delta_per_lap", added_laps.alias("added_laps")
    )
