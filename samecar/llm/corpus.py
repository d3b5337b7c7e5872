"""Shared helpers for corpus operators: a standard document schema, materialization and consecutive row numbers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from samecar.llm.kernels.arrays import counts_to_offsets
from samecar.runtime import materialize

# Enough slices for hash partitioning to distribute them evenly across the shuffle partitions.
SLICES_PER_PARTITION = 8
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Use smaller batches than Spark's 64 MB default, since a task holds several off-heap copies of each batch.
BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"
TEXT_BATCH_BYTES = "3m"


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def wrap_documents(docs: DataFrame) -> DataFrame:
    """Return `doc_id`, a non-null `text` and the original columns nested in a `row` struct.

    Nesting prevents name collisions between intermediate columns and the caller's. Spark prunes `row` if it is
    unused. Also sets the session's Arrow batch size limit to `TEXT_BATCH_BYTES` unless already configured.
    """
    conf = docs.sparkSession.conf
    conf.set(BATCH_LIMIT, conf.get(BATCH_LIMIT, TEXT_BATCH_BYTES))
    return docs.select(
        F.col("doc_id").cast("long"),
        text_or_empty().alias("text"),
        F.struct("*").alias("row"),
    )


def wrap_documents_with_key(docs: DataFrame) -> DataFrame:
    """Apply `wrap_documents` and add a unique `key` column using `with_key`."""
    return with_key(wrap_documents(docs))


def with_key(df: DataFrame) -> DataFrame:
    """Add a unique, non-null `key` column that follows `doc_id` order. Requires `doc_id` and `row` columns.

    Uses `doc_id` if it is already unique and non-null. Otherwise the rows are sorted, assigned a surrogate key
    and materialized once. Null ids sort last, and duplicate ids are ordered by a content hash.
    """
    if df.select(F.count("*") == F.count_distinct("doc_id")).first()[0]:
        return df.withColumn("key", F.col("doc_id"))
    indexed_df = df.withColumn("key", F.monotonically_increasing_id())
    sorted_df = indexed_df.orderBy(
        F.asc_nulls_last("doc_id"), F.xxhash64(F.col("row").cast("string")), "key"
    )
    return materialize_and_release_shuffles(
        sorted_df.withColumn("key", F.monotonically_increasing_id())
    )


def materialize_and_release_shuffles(df: DataFrame) -> DataFrame:
    """Materialize `df` in the shared directory with shuffle file cleanup enabled.

    Downstream steps never need those shuffle files, even after executor loss. If left to garbage collection,
    they would accumulate to several times the size of the corpus.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(SHUFFLE_CLEANUP_CONF)
    conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df)
    finally:
        conf.set(SHUFFLE_CLEANUP_CONF, previous_value)


def assign_row_numbers(
    df: DataFrame, key_cols: Sequence[str], output_col: str, by: Sequence[str] = ()
) -> tuple[DataFrame, int]:
    """Return `df` with consecutive zero-based row numbers in `output_col`, and the row count. Scans `df` twice.

    Rows are ordered by `by`, then by a hash of the unique key `key_cols`; these columns must be non-null. The
    numbering is therefore independent of partitioning, and hash ranges form balanced slices regardless of skew.
    Each slice is numbered independently and offset by the row count of the preceding slices. Only one count per
    slice is collected to the driver.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key_hash = F.xxhash64(*key_cols)
    sliced_df = df.withColumn(
        "slice",
        F.shiftright(
            key_hash, 64 - (SLICES_PER_PARTITION * num_partitions).bit_length()
        ),
    )
    slice_key = [*by, "slice"]
    sizes = (
        sliced_df.groupBy(*slice_key)
        .count()
        .toArrow()
        .sort_by([(column, "ascending") for column in slice_key])
    )
    offsets = counts_to_offsets(sizes["count"].to_numpy())
    offsets_df = df.sparkSession.createDataFrame(
        sizes.select(slice_key).append_column("earlier", [offsets[:-1]])
    )
    local_index = (
        F.row_number().over(Window.partitionBy(*slice_key).orderBy(key_hash, *key_cols))
        - 1
    )
    indexed_df = sliced_df.withColumn(output_col, local_index).join(
        F.broadcast(offsets_df), slice_key
    )
    return indexed_df.select(
        *df.columns, (F.col("earlier") + F.col(output_col)).alias(output_col)
    ), int(offsets[-1])
