"""Read and write named tables, stored as zstd-compressed Parquet at `<root>/<name>.parquet`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from samecar.sources import files, schemas

COMPRESSION = "zstd"


class MissingTableError(ValueError):
    """Raised when a required table is missing or only partially written."""


def table_path(root: str, name: str) -> str:
    """Return the path of the table `name` under `root`."""
    return f"{str(root).rstrip('/')}/{name}.parquet"


def has_table(spark: SparkSession, root: str, name: str) -> bool:
    """Tell whether the table was written to its end; a half-written one does not count."""
    return files.is_write_complete(spark, table_path(root, name))


def load_raw_table(
    spark: SparkSession, root: str, name: str, schema: str | None = None
) -> DataFrame:
    """Load a table by name, exactly as stored. Passing `schema` avoids a Spark job for schema inference.

    Raises `MissingTableError` if the table does not exist or was only partially written by `save_table`.
    """
    path = table_path(root, name)
    if not files.exists(spark, path):
        raise MissingTableError(
            f"Table '{name}' is missing: there is nothing at {path}"
        )
    if files.is_partially_written(spark, path):
        raise MissingTableError(
            f"Table '{name}' is half-written: {path} has no _SUCCESS marker"
        )
    return (spark.read.schema(schema) if schema else spark.read).parquet(
        files.escape_glob(path)
    )


def load_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Load a table by name, with the library's column names even if it was ingested from a download."""
    return schemas.conform_to_schema(load_raw_table(spark, root, name), name)


def load_tables(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    """Load each named table with `load_table`."""
    return [load_table(spark, root, name) for name in names]


def save_table(df: DataFrame, root: str, name: str) -> DataFrame:
    """Overwrite the named table with `df` and return a DataFrame that reads the written data."""
    path = table_path(root, name)
    df.write.parquet(path, mode="overwrite", compression=COMPRESSION)
    return df.sparkSession.read.schema(df.schema).parquet(files.escape_glob(path))
