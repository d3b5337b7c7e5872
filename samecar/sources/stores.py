"""Incrementally maintained lap and edge tables."""

from __future__ import annotations

import logging
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from samecar.keys import ENTRY_KEYS, LAP_KEYS, PAIR_KEYS, DRIVER_RACE_KEYS, TEAM_KEYS
from samecar.operators.corrections import rulings
from samecar.operators.deltas import (
    comparable_laps,
    deltas_between,
    pooled,
    race_deltas,
    timed_entries,
)
from samecar.operators.laps import deduplicate_laps
from samecar.operators.pairing import with_reversed_pairs
from samecar.runtime import broadcast_if_small, materialize, materialize_counted
from samecar.sources.commits import KeyedTable
from samecar.sources.edges import (
    CORRECTIONS,
    EDGE_TABLE,
    SEASONS,
    open_incremental_edges,
)
from samecar.sources.pruning import build_pushdown_filter
from samecar.sources.tables import table_path

log = logging.getLogger(__name__)


class LapStore:
    """Deduplicated laps with the latest steward corrections applied."""

    def __init__(self, spark: SparkSession, root: str):
        self._laps = KeyedTable(spark, root, "corrected_laps", LAP_KEYS)

    def load(self, lap_times: DataFrame) -> None:
        """Load the uncorrected lap times, unless the table already exists."""
        if not self._laps.exists():
            default_exprs = [
                "bigint(NULL) AS correction_id",
                "CAST(NULL AS timestamp_ntz) AS issued_at",
                "false AS voided",
            ]
            self._laps.upsert(
                deduplicate_laps(lap_times).selectExpr("*", *default_exprs), "timing"
            )

    def merge(self, corrections: DataFrame) -> None:
        """Upsert each lap's latest correction if it is newer than the stored one by (`issued_at`, `correction_id`).

        Voided laps are soft-deleted, so that an older, late-arriving correction cannot restore them.
        """
        incoming = rulings(
            corrections.withColumn(
                "issued_at", F.col("issued_at").cast("timestamp_ntz")
            )
        )
        existing = self._laps.read(corrections.select("race_id")).filter(
            "correction_id IS NOT NULL"
        )
        newer_corrections = incoming.join(
            existing.selectExpr(
                *LAP_KEYS, "struct(issued_at, correction_id) AS standing"
            ),
            LAP_KEYS,
            "left",
        ).filter("standing IS NULL OR struct(issued_at, correction_id) > standing")
        changes, change_count = materialize_counted(
            newer_corrections.select(*existing.columns)
        )
        if change_count:
            self._laps.upsert(changes, "corrections")

    def read(self, driver_races: DataFrame | None = None) -> DataFrame:
        """Return non-voided laps with their applied `correction_id`, optionally filtered to `driver_races`."""
        return (
            self._laps.read(driver_races)
            .filter("NOT voided")
            .select(*LAP_KEYS, "milliseconds", "correction_id")
        )


class RevisableEdges:
    """Edge totals stored with their underlying race deltas, so that revising a race processes only that race's rows.

    A revision is first committed to the race deltas along with its increments, which are then applied to the edges
    under that commit's name. If a revision is interrupted between the two writes, the next one completes it.
    """

    def __init__(self, spark: SparkSession, root: str, keeper: str):
        self._edges = open_incremental_edges(spark, root, keeper)
        self._races = KeyedTable(
            spark,
            table_path(root, EDGE_TABLE),
            f"_{keeper}_by_race",
            [*TEAM_KEYS, *PAIR_KEYS],
        )

    def revise(self, deltas: DataFrame, label: str) -> None:
        """Idempotently upsert race `deltas` and update the edge totals. A null `delta_ms` deletes the stored delta."""
        keys = self._races.keys
        deltas = deltas.filter("driver_id < rival_id").select(*keys, "laps", "delta_ms")
        if self._races.exists():
            self._catch_up()
            deltas = materialize(deltas)
            existing = self._races.read(deltas.select(*keys))
        else:
            existing = deltas.limit(0)
        changes, change_count = materialize_counted(
            deltas.join(
                existing.selectExpr(*keys, "laps AS old_laps", "delta_ms AS old_ms"),
                keys,
                "left",
            )
            .selectExpr(
                *deltas.columns,
                "if(delta_ms IS NULL, 0, laps) - coalesce(old_laps, 0) AS added_laps",
                "coalesce(delta_ms, 0) - coalesce(old_ms, 0) AS added_ms",
            )
            .filter("added_laps != 0 OR added_ms != 0")
        )
        if change_count or not self._races.exists():
            self._races.upsert(changes, label, delete_where="delta_ms IS NULL")
            self._catch_up()

    def read(self) -> DataFrame:
        """Return a snapshot of (`driver_id`, `rival_id`, `laps`, `delta_ms`) that is unaffected by later commits."""
        return self._edges.read()

    def _catch_up(self) -> None:
        revision, changes = self._races.last_upsert()
        if revision not in self._edges.labels():
            increments = with_reversed_pairs(
                changes.selectExpr(
                    *PAIR_KEYS, "added_laps AS laps", "added_ms AS delta_ms"
                ),
                ["delta_ms"],
            )
            self._edges.upsert(
                pooled(_union_with_existing(increments, self._edges), PAIR_KEYS),
                revision,
                delete_where="laps = 0",
            )


class LapStoreEdges(RevisableEdges):
    """Edge totals derived from a `LapStore` under the same root directory."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root, CORRECTIONS)
        self._laps = LapStore(spark, root)

    def load(self, results: DataFrame, lap_times: DataFrame) -> None:
        """Run the initial load of the lap and edge tables, skipping any that already exist."""
        self._laps.load(lap_times)
        if not self._edges.exists():
            self.revise(race_deltas(results, self._laps.read()), "build")

    def correct(self, results: DataFrame, corrections: DataFrame) -> None:
        """Merge `corrections` into the laps, recompute the affected teams' deltas, and upsert or delete edges."""
        self._laps.merge(corrections)
        results = results.filter(build_pushdown_filter(corrections, "race_id"))
        affected_teams = results.join(
            corrections, DRIVER_RACE_KEYS, "left_semi"
        ).select(*TEAM_KEYS)
        entries = materialize(
            comparable_laps(results.join(affected_teams, TEAM_KEYS, "left_semi"))
        )
        entry_times = timed_entries(
            entries, self._laps.read(entries.select(*DRIVER_RACE_KEYS))
        ).select(*ENTRY_KEYS, "comparable_ms")
        self.revise(
            deltas_between(entries.join(entry_times, ENTRY_KEYS, "left")), "corrections"
        )


def diff_edge_totals(old_edges: DataFrame, new_edges: DataFrame) -> DataFrame:
    """Compare two tables of edge totals, giving each pair an `outcome` of 'added', 'removed', 'changed' or 'same'."""
    before = old_edges.selectExpr(
        *PAIR_KEYS, "laps AS old_laps", "delta_ms AS old_delta_ms"
    )
    after = new_edges.selectExpr(
        *PAIR_KEYS, "laps AS new_laps", "delta_ms AS new_delta_ms"
    )
    return before.join(after, PAIR_KEYS, "full").selectExpr(
        "*",
        """CASE WHEN old_laps IS NULL THEN 'added'
                WHEN new_laps IS NULL THEN 'removed'
                WHEN old_laps != new_laps OR old_delta_ms != new_delta_ms THEN 'changed'
                ELSE 'same' END AS outcome""",
    )


class IncrementalSeasonEdges:
    """Edge totals loaded incrementally in whole seasons, without reprocessing earlier laps."""

    def __init__(self, spark: SparkSession, root: str):
        self._edges = open_incremental_edges(spark, root, SEASONS)

    def missing_spans(self, seasons: list[int]) -> list[tuple[int, int]]:
        """Return (first, last) for each contiguous range of `seasons` that has not been loaded yet."""
        loaded_spans = [
            tuple(map(int, label.split("_")[1:]))
            for label in self._edges.labels()
            if label.startswith(SEASONS)
        ]
        missing = sorted(
            season
            for season in seasons
            if not any(first <= season <= last for first, last in loaded_spans)
        )
        spans = (
            list(span)
            for _, span in groupby(
                missing, lambda season: season - missing.index(season)
            )
        )
        return [(span[0], span[-1]) for span in spans]

    def deliver(
        self,
        first: int,
        last: int,
        results: DataFrame,
        lap_times: DataFrame,
        races: DataFrame,
    ) -> None:
        """Load seasons `first` through `last`. The commit label records the range atomically with the data."""
        log.info("Adding seasons %d to %d.", first, last)
        season_races = races.filter(F.col("season").between(first, last)).select(
            "race_id"
        )
        race_ids = broadcast_if_small(season_races, season_races.count())
        deltas = race_deltas(
            *(df.join(race_ids, "race_id", "left_semi") for df in (results, lap_times))
        )
        increments = materialize(
            pooled(deltas, PAIR_KEYS).selectExpr(
                "*", f"struct({last} AS season, laps) AS newest"
            )
        )
        grouped = _union_with_existing(increments, self._edges).groupBy(*PAIR_KEYS)
        aggregates = (
            F.expr("sum(laps) AS laps"),
            F.expr("sum(delta_ms) AS delta_ms"),
            F.expr("max(newest) AS newest"),
        )
        self._edges.upsert(grouped.agg(*aggregates), f"{SEASONS}_{first}_{last}")

    def is_empty(self) -> bool:
        """Return True if no seasons have been loaded yet."""
        return not self._edges.exists()

    def read(self) -> DataFrame:
        """Return each edge's totals and a `newest` struct with the last `season` and the `laps` of its latest span."""
        return self._edges.read()


def _union_with_existing(increments: DataFrame, edges: KeyedTable) -> DataFrame:
    """Union `increments` with the existing rows for the same driver pairs."""
    return (
        increments.unionByName(edges.read(increments.select(*PAIR_KEYS)))
        if edges.exists()
        else increments
    )
