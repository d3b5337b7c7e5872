"""Shared scratch storage, lineage truncation and sizing helpers for multi-step jobs."""

from __future__ import annotations

import math
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from samecar.sources import files

# A million rows of a few numeric columns make a hash table of about 100 MB.
BROADCAST_ROW_LIMIT = 1_000_000

# Without this setting, shuffle files remain on disk until their query is garbage collected.
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_SHUFFLE_BY_ALL_JOIN_KEYS = "spark.sql.requireAllClusterKeysForCoPartition"

_app_temp_dirs: dict[str, str] = {}
_scoped_temp_dir: ContextVar[str | None] = ContextVar("passing_folder", default=None)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the folder that every executor can reach, as named by `spark.checkpoint.dir`.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="samecar-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under this application's subdirectory of the shared directory."""
    return f"{_get_application_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def new_temp_path(spark: SparkSession) -> str:
    """Return a unique path in the shared directory that is deleted when the application exits."""
    app_dir = _get_application_dir(spark)
    if app_dir not in _app_temp_dirs:
        _app_temp_dirs[app_dir] = files.create_temp_dir(spark, app_dir)
    return (
        f"{_scoped_temp_dir.get() or _app_temp_dirs[app_dir]}/step-{uuid.uuid4().hex}"
    )


@contextmanager
def passing_steps(spark: SparkSession) -> Iterator[None]:
    """Scope intermediate results to a temporary directory that is deleted on exit, with shuffle cleanup enabled."""
    temp_dir = new_temp_path(spark)
    previous_cleanup = spark.conf.get(_SHUFFLE_CLEANUP)
    token = _scoped_temp_dir.set(temp_dir)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_cleanup)
        _scoped_temp_dir.reset(token)
        file_system, hadoop_path = files.resolve_hadoop_path(spark, temp_dir)
        file_system.delete(hadoop_path, True)


@contextmanager
def joins_within_buckets(spark: SparkSession) -> Iterator[None]:
    """Temporarily allow shuffle-free joins between tables co-partitioned on a subset of the join keys."""
    previous_value = spark.conf.get(_SHUFFLE_BY_ALL_JOIN_KEYS)
    spark.conf.set(_SHUFFLE_BY_ALL_JOIN_KEYS, "false")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_BY_ALL_JOIN_KEYS, previous_value)


class IterationCheckpoint:
    """A checkpoint table for iterative jobs, stored in its own directory. Only the latest version is retained."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = new_temp_path(spark)
        self._version = 0

    def replace(
        self, frame: DataFrame, keys: Sequence[str] = (), buckets: int = 0
    ) -> DataFrame:
        """Materialize and return `frame`. The previous version is deleted after the write and can no longer be read.

        If `buckets` is set, the table is written with `materialize_bucketed`.
        """
        path = f"{self._folder}/{self._version + 1}"
        materialized = (
            materialize_bucketed(frame, keys, buckets, path)
            if buckets
            else _materialize_at(frame, path)
        )
        self.clear()
        self._version += 1
        return materialized

    def clear(self) -> None:
        """Delete the latest version."""
        file_system, hadoop_path = files.resolve_hadoop_path(
            self._spark, f"{self._folder}/{self._version}"
        )
        file_system.delete(hadoop_path, True)


def _get_application_dir(spark: SparkSession) -> str:
    return f"{get_shared_dir(spark)}/samecar-{spark.sparkContext.applicationId}"


def checkpoint(frame: DataFrame) -> DataFrame:
    """Truncate the lineage of `frame` with a reliable checkpoint, which survives executor loss."""
    sc = frame.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_dir(frame.sparkSession))
    return frame.checkpoint()


def materialize(frame: DataFrame) -> DataFrame:
    """Truncate the lineage of `frame` by writing it to the shared directory, for reuse in later joins.

    A stored table has accurate size statistics, which Spark uses to choose a join strategy. A checkpoint is cheaper
    to write but keeps the planner's size estimate, which is squared by every self-join in a loop.
    """
    return _materialize_at(frame, new_temp_path(frame.sparkSession))


def _materialize_at(frame: DataFrame, path: str) -> DataFrame:
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def materialize_bucketed(
    frame: DataFrame, keys: Sequence[str], buckets: int, path: str | None = None
) -> DataFrame:
    """Materialize `frame` bucketed by `keys`, so that later joins on those keys do not shuffle it again.

    Spark reads bucketing metadata only from the catalog, so a table is registered and immediately dropped, which
    leaves the files in place. `frame` should already be partitioned to match, or every task writes to every bucket.
    `path` may be an unused path from `new_temp_path`.
    """
    spark = frame.sparkSession
    table_name = f"samecar_step_{uuid.uuid4().hex}"
    frame.write.bucketBy(buckets, *keys).saveAsTable(
        table_name, "parquet", path=path or new_temp_path(spark)
    )
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


def materialize_measured(
    frame: DataFrame,
    cut: Callable[[DataFrame], DataFrame] = materialize,
    **measures: str,
) -> tuple[DataFrame, dict[str, Any]]:
    """Truncate the lineage of `frame` using `cut` and compute the named SQL aggregates in the same pass."""
    observation = Observation()
    aggregates = [F.expr(f"{sql} AS {name}") for name, sql in measures.items()]
    return cut(frame.observe(observation, *aggregates)), observation.get


def materialize_counted(frame: DataFrame, where: str = "true") -> tuple[DataFrame, int]:
    """Materialize `frame` and count the rows that match `where`."""
    materialized, metrics = materialize_measured(frame, row_count=f"count_if({where})")
    return materialized, metrics["row_count"]


def create_literal_df(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows. Using Arrow gives it a known size and avoids Python tasks."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(StructType.fromDDL(schema)))
    )


def fits_broadcast(row_count: int) -> bool:
    """Return whether a narrow table with `row_count` rows is small enough to broadcast."""
    return row_count <= BROADCAST_ROW_LIMIT


def broadcast_if_small(frame: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint to a narrow table if `row_count` is within the limit; otherwise return it unchanged."""
    return F.broadcast(frame) if fits_broadcast(row_count) else frame


def task_count(
    spark: SparkSession, work_units: float, least: float, most: float
) -> int:
    """Return the number of tasks for a workload that is far more expensive than its input size suggests.

    All cores are used as long as each gets `least` units of work, and no task gets more than `most`.
    """
    usable_cores = min(
        spark.sparkContext.defaultParallelism, math.ceil(work_units / least)
    )
    return max(1, usable_cores, math.ceil(work_units / most))
