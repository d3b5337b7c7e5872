"""Convert downloaded CSV files into typed, named Parquet tables."""

from __future__ import annotations

import csv
import logging
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from samecar.functions.csv_fields import NULL_MARKER
from samecar.runtime import new_temp_path
from samecar.sources import files
from samecar.sources.tables import has_table, load_raw_table, save_table

log = logging.getLogger(__name__)

Result = TypeVar("Result")

SUFFIX = ".csv"
# Convert several files concurrently so that small files do not leave the cluster idle.
MAX_CONCURRENT_FILES = 8

_INTEGER_PATTERN = "[+-]?[0-9]+"
_NUMBER_PATTERN = "[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?"
_DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
# (Spark SQL type, catalogue type) pairs, from narrowest to widest. Integers too long for any numeric type are
# stored as strings to avoid losing precision.
_VALUE_TYPES = (
    ("bigint", "integer"),
    ("decimal(38,0)", "integer"),
    ("string", "integer"),
    ("double", "double"),
    ("date", "date"),
    ("string", "string"),
)
CATALOGUE_SCHEMA = "table_name string, column_no int, column_name string, value_type string, row_count bigint, null_count bigint"


@dataclass(frozen=True)
class FileOutcome:
    """One file's ingest result: 'converted', 'kept' (table exists), 'shadowed' (duplicate stem) or 'ignored'."""

    file_path: str
    table_name: str | None
    outcome: str

    @property
    def is_stored(self) -> bool:
        """Whether the file's rows are stored in a table."""
        return self.outcome in ("converted", "kept")


def table_name(path: str) -> str:
    """Return the stem of a CSV file's name, or raise `ValueError` for any other file."""
    if not path.endswith(SUFFIX):
        raise ValueError(f"Cannot ingest {path}: its name does not end in {SUFFIX}")
    return path.rpartition("/")[2].removesuffix(SUFFIX)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: str | None = None,
    null_marker: str = NULL_MARKER,
) -> DataFrame:
    """Read a CSV file with a header. Short lines are padded with nulls and extra fields are dropped.

    With a `schema`, fields map to columns by position and values that cannot be cast become null. Otherwise, each
    column gets the narrowest type that fits all its values, with `header` and `value_type` stored in its metadata.
    Spark's CSV reader is avoided because it infers `1:02:03.456` as a timestamp and treats a line of spaces as empty.
    """
    if not files.exists(spark, path):
        raise FileNotFoundError(f"There is no CSV file at {path}")
    text_df = spark.read.text(files.escape_glob(_ensure_readable_path(spark, path)))
    lines = text_df.selectExpr("value", "monotonically_increasing_id() AS line").filter(
        "value != ''"
    )
    header_text, header_line_id = lines.first() or ('""', 0)
    headers = (
        StructType.fromDDL(schema).names if schema else next(csv.reader([header_text]))
    )
    raw_schema = ", ".join(f"c{i} string" for i in range(len(headers)))
    fields = F.from_csv("value", raw_schema, {"escape": '"', "nullValue": null_marker})
    raw_df = (
        lines.filter(f"line != {header_line_id}")
        .select(fields.alias("fields"))
        .select("fields.*")
    )
    if schema:
        sql_types = (
            field.dataType.simpleString() for field in StructType.fromDDL(schema)
        )
        return raw_df.select(
            *(
                _try_cast_column(i, sql_type).alias(headers[i])
                for i, sql_type in enumerate(sql_types)
            )
        )
    names = _deduplicate_column_names(headers)
    return raw_df.select(
        *(
            _try_cast_column(i, sql_type).alias(
                names[i], metadata={"header": headers[i], "value_type": value_type}
            )
            for i, (sql_type, value_type) in enumerate(_infer_column_types(raw_df))
        )
    )


def _try_cast_column(position: int, sql_type: str) -> Column:
    return F.expr(f"try_cast(nullif(c{position}, '') AS {sql_type})")


def _deduplicate_column_names(headers: list[str]) -> list[str]:
    """Append the column position to empty or duplicate (case-insensitive) headers, which Spark cannot write."""
    names = {}
    for position, name in enumerate(headers, 1):
        while not name or name.lower() in names:
            name = f"{name}_{position}"
        names[name.lower()] = name
    return list(names.values())


def _ensure_readable_path(spark: SparkSession, path: str) -> str:
    """Return `path`, or a temporary copy if the file name starts with `_` or `.`, which Spark skips as hidden."""
    if not path.rpartition("/")[2].startswith(("_", ".")):
        return path
    temp_path = new_temp_path(spark)
    files.copy(spark, path, temp_path)
    return temp_path


def _infer_column_types(raw_df: DataFrame) -> list[tuple[str, str]]:
    """Infer each column's `_VALUE_TYPES` entry in one pass, using a bitmask of the narrowest type of each value."""

    def build_type_mask(column: str) -> str:
        def matches(pattern: str) -> str:
            return rf"{column} RLIKE r'^{pattern}\z'"

        def can_cast(sql_type: str) -> str:
            return f"try_cast({column} AS {sql_type}) IS NOT NULL"

        return f"""bit_or(CASE WHEN coalesce({column}, '') = '' THEN 0
                               WHEN {matches(_INTEGER_PATTERN)} THEN if({can_cast("bigint")}, 1, if({can_cast("decimal(38,0)")}, 2, 4))
                               WHEN {matches(_NUMBER_PATTERN)} THEN 8
                               WHEN {matches(_DATE_PATTERN)} AND {can_cast("date")} THEN 16
                               ELSE 32 END)"""

    def resolve_common_type(mask: int | None) -> tuple[str, str]:
        seen_types = [
            entry for bit, entry in enumerate(_VALUE_TYPES) if (mask or 0) >> bit & 1
        ]
        mixes_dates_and_numbers = ("date", "date") in seen_types[1:]
        return (
            seen_types[-1]
            if seen_types and not mixes_dates_and_numbers
            else _VALUE_TYPES[-1]
        )

    return [
        resolve_common_type(mask)
        for mask in raw_df.selectExpr(*map(build_type_mask, raw_df.columns)).first()
    ]


def ingest_file(
    spark: SparkSession, path: str, root: str, schema: str | None = None
) -> str:
    """Ingest one CSV file as the table `<stem>`. Return 'converted', or 'kept' if a complete table already exists."""
    name = table_name(path)
    if has_table(spark, root, name):
        log.info("Skipping %s: table %s is already stored.", path, name)
        return "kept"
    save_table(read_csv(spark, path, schema), root, name)
    return "converted"


def ingest_directory(
    spark: SparkSession, source_dir: str, root: str
) -> list[FileOutcome]:
    """Recursively ingest the CSV files under `source_dir`. For duplicate stems, the first path in sort order is used.

    Safe to rerun after an interruption: complete tables are skipped and partially written ones are overwritten.
    """
    if not source_dir or not files.exists(spark, source_dir):
        raise FileNotFoundError(
            f"There is no folder to search for CSV files at {source_dir!r}"
        )
    paths = files.list_files_recursive(spark, source_dir)
    path_by_table = {
        table_name(path): path for path in reversed(paths) if path.endswith(SUFFIX)
    }

    def ingest(path: str) -> FileOutcome:
        if not path.endswith(SUFFIX):
            return FileOutcome(path, None, "ignored")
        name = table_name(path)
        if path_by_table[name] != path:
            log.warning(
                "Skipping %s: table %s comes from %s.", path, name, path_by_table[name]
            )
            return FileOutcome(path, name, "shadowed")
        return FileOutcome(path, name, ingest_file(spark, f"{source_dir}/{path}", root))

    return run_concurrently(spark, ingest, paths)


def describe_table(spark: SparkSession, root: str, name: str) -> list[dict]:
    """Profile a stored table and return one `CATALOGUE_SCHEMA` row per column."""
    df = load_raw_table(spark, root, name)
    aliases = [f"c{i}" for i in range(len(df.columns))]
    row_count, *non_null_counts = (
        df.toDF(*aliases).selectExpr(*(f"count({c})" for c in ["*", *aliases])).first()
    )
    type_labels = dict(_VALUE_TYPES)
    return [
        {
            "table_name": name,
            "column_no": column_no,
            "column_name": field.metadata.get("header", field.name),
            "value_type": field.metadata.get("value_type")
            or type_labels.get(field.dataType.simpleString(), "string"),
            "row_count": row_count,
            "null_count": row_count - non_null_counts[column_no - 1],
        }
        for column_no, field in enumerate(df.schema, 1)
    ]


def run_concurrently(
    spark: SparkSession, job: Callable[[str], Result], names: Iterable[str]
) -> list[Result]:
    """Run `job` for each of `names` in a thread pool and return the results in input order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_FILES) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), name) for name in names
        ]
        return [future.result() for future in futures]
