"""Storage for the edge table, the input to every comparison. Each root directory has at most one.

The table is either written by a full build, as plain Parquet, or maintained incrementally by a single batch or
streaming job (its `keeper`). Incremental commits are stored inside the table directory and supersede any rows from
a full build, while a new full build overwrites the whole directory. `load_edges` therefore reads the latest write.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from samecar.keys import PAIR_KEYS
from samecar.operators.deltas import per_lap
from samecar.runtime import materialize
from samecar.sources.commits import KeyedTable
from samecar.sources.tables import has_table, load_raw_table, save_table, table_path

EDGE_TABLE = "teammate_lap_deltas"
EDGE_SCHEMA = "driver_id bigint, rival_id bigint, laps bigint, delta_per_lap double"
# Update sources that can own an incrementally maintained table.
CORRECTIONS, SEASONS, LAP_FEED = KEEPERS = ("corrections", "seasons", "lap_feed")


class EdgeTableConflictError(ValueError):
    """Raised when a job tries to update another job's edge table, whose underlying laps it cannot determine."""


def save_edges(edges: DataFrame, root: str) -> DataFrame:
    """Overwrite the edge table, including any incremental commits, and return the stored rows."""
    return save_table(edges.to(StructType.fromDDL(EDGE_SCHEMA)), root, EDGE_TABLE)


def has_edges(spark: SparkSession, root: str) -> bool:
    """Return whether `root` contains a fully written edge table."""
    return (
        has_table(spark, root, EDGE_TABLE)
        or _find_edge_table_owner(spark, root) is not None
    )


def load_edges(spark: SparkSession, root: str) -> DataFrame:
    """Return the edges as of now. Raises `MissingTableError` if there are none or they are half-written."""
    if keeper := _find_edge_table_owner(spark, root):
        return materialize(
            per_lap(
                _open_keyed_edge_table(spark, root, keeper)
                .read()
                .select(*PAIR_KEYS, "laps", "delta_ms")
            )
        )
    return load_raw_table(spark, root, EDGE_TABLE, EDGE_SCHEMA)


def open_incremental_edges(spark: SparkSession, root: str, keeper: str) -> KeyedTable:
    """Open the edge totals (`laps` and `delta_ms`) for incremental updates by one of `KEEPERS`.

    A table written by another job is rejected, since updating it could double-count laps. Only the corrections job
    may take over a full build, because it starts by recomputing the deltas from all laps.
    """
    owner = _find_edge_table_owner(spark, root)
    if owner is None and keeper != CORRECTIONS and has_table(spark, root, EDGE_TABLE):
        owner = "a full build"
    if owner not in (None, keeper):
        raise EdgeTableConflictError(
            f"The edge table under {root} comes from {owner}, so it cannot follow {keeper}. Choose another folder."
        )
    return _open_keyed_edge_table(spark, root, keeper)


def _find_edge_table_owner(spark: SparkSession, root: str) -> str | None:
    return next(
        (
            keeper
            for keeper in KEEPERS
            if _open_keyed_edge_table(spark, root, keeper).exists()
        ),
        None,
    )


def _open_keyed_edge_table(spark: SparkSession, root: str, keeper: str) -> KeyedTable:
    return KeyedTable(spark, table_path(root, EDGE_TABLE), f"_{keeper}", PAIR_KEYS)
