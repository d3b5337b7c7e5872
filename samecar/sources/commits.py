"""Parquet tables updated through atomic, labelled commits.

A commit is one Spark write to a new subdirectory, `<number>-<label>`, and becomes visible once its `_SUCCESS`
marker exists. Files are never rewritten or deleted, so an interrupted write leaves the table unchanged, and an
update writes only the changed rows. Concurrent writers are not supported. Each table instance lists the commits
once, and afterwards sees only that snapshot and its own commits.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from samecar.sources import files
from samecar.sources.pruning import build_pushdown_filter
from samecar.sources.tables import COMPRESSION, MissingTableError

# Maximum number of incremental commits that a read has to merge into the base snapshot.
COMPACT_AFTER = 64
_FULL_COPY = "compacted"


class _CommitLog:
    def __init__(self, spark: SparkSession, root: str, name: str):
        self._spark = spark
        self._path = f"{str(root).rstrip('/')}/{name}"
        self._schema = None

    def exists(self) -> bool:
        """Return whether the table has a completed commit."""
        return bool(self._folders)

    def labels(self) -> list[str]:
        """Return the labels of the completed commits, oldest first."""
        return list(map(_parse_commit_label, self._folders))

    @cached_property
    def _folders(self) -> list[str]:
        return files.list_completed_dirs(self._spark, self._path)

    def _write(self, df: DataFrame, label: str) -> DataFrame:
        if not re.fullmatch(r"[\w.-]+", label):
            raise ValueError(
                f"A commit label may hold only letters, digits, '_', '.' and '-': {label!r}"
            )
        commit_no = (
            max((int(folder.partition("-")[0]) for folder in self._folders), default=0)
            + 1
        )
        while files.exists(self._spark, f"{self._path}/{commit_no:010d}-{label}"):
            commit_no += 1
        folder = f"{commit_no:010d}-{label}"
        commit_df = df.selectExpr("*", f"{commit_no}L AS commit_no")
        commit_df.write.parquet(f"{self._path}/{folder}", compression=COMPRESSION)
        self._folders.append(folder)
        self._schema = commit_df.schema
        return self._scan([folder]).select(*df.columns)

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        if not folders:
            raise MissingTableError(
                f"The table at {self._path} has no finished commit."
            )
        reader = (
            self._spark.read.schema(self._schema) if self._schema else self._spark.read
        )
        return reader.parquet(
            *(files.escape_glob(f"{self._path}/{folder}") for folder in folders)
        )


class AppendTable(_CommitLog):
    """An append-only table. Only the latest commit for each label is read, so replaying a batch is idempotent."""

    def append(self, df: DataFrame, label: str) -> None:
        """Append `df`, superseding any earlier commit with the same label."""
        self._write(df, label)

    def read(self) -> DataFrame:
        """Return all rows."""
        latest_by_label = {
            _parse_commit_label(folder): folder for folder in self._folders
        }
        return self._scan(list(latest_by_label.values())).drop("commit_no")


class KeyedTable(_CommitLog):
    """A merge-on-read table that exposes the latest committed row per non-null key. Files are sorted by key."""

    def __init__(self, spark: SparkSession, root: str, name: str, keys: Sequence[str]):
        super().__init__(spark, root, name)
        self.keys = list(keys)

    def upsert(
        self, df: DataFrame, label: str, delete_where: str = "false"
    ) -> DataFrame:
        """Upsert `df`, writing tombstones for the rows that match `delete_where`.

        Returns `df` read back from storage, so callers can reuse it without recomputation.
        """
        if len(self._since_full_copy()) > COMPACT_AFTER:
            self.compact()
        changes = df.selectExpr("*", f"({delete_where}) IS TRUE AS deleted")
        return self._write(changes.sortWithinPartitions(*self.keys), label).drop(
            "deleted"
        )

    def last_upsert(self) -> tuple[str, DataFrame]:
        """Return the unique commit name and the rows of the latest upsert, including tombstones."""
        folder = next(
            folder
            for folder in reversed(self._folders)
            if _parse_commit_label(folder) != _FULL_COPY
        )
        return folder, self._scan([folder]).drop("deleted", "commit_no")

    def compact(self) -> None:
        """Commit a full snapshot, so that later reads skip all earlier commits."""
        self._write(
            self.read()
            .selectExpr("*", "false AS deleted")
            .sortWithinPartitions(*self.keys),
            _FULL_COPY,
        )

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally filtered by a semi join on the key columns of `matching`.

        `matching` must include the first key column, which is used for predicate pushdown.
        """
        pushdown_filter = (
            "true"
            if matching is None
            else build_pushdown_filter(matching, self.keys[0])
        )

        def scan_matching(folders: Sequence[str]) -> DataFrame:
            df = self._scan(folders).filter(pushdown_filter)
            if matching is None:
                return df
            return df.join(matching.distinct(), matching.columns, "left_semi").select(
                *df.columns
            )

        folders = self._since_full_copy()
        snapshot = scan_matching(folders[:1])
        if folders[1:]:
            # Deduplicate only the incremental commits; the base snapshot just needs an anti join on their keys.
            changes = (
                scan_matching(folders[1:])
                .groupBy(*self.keys)
                .agg(F.expr("max_by(struct(*), commit_no) AS latest"))
            )
            unchanged = snapshot.join(changes, self.keys, "left_anti")
            snapshot = changes.select("latest.*").unionByName(unchanged)
        return snapshot.filter("NOT deleted").drop("deleted", "commit_no")

    def _since_full_copy(self) -> list[str]:
        folders = self._folders
        return folders[
            max(
                (
                    i
                    for i, folder in enumerate(folders)
                    if _parse_commit_label(folder) == _FULL_COPY
                ),
                default=0,
            ) :
        ]


def _parse_commit_label(folder: str) -> str:
    return folder.partition("-")[2]
