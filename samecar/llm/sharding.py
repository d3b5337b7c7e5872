"""Deterministically shuffle a corpus into shards.

Every document gets a global row number, which a Feistel permutation maps to a shuffled position. Positions are
assigned to shards round-robin, so a document's shard and slot can be computed from its row number, and vice
versa. A reader can therefore resume or audit a shuffle without an index.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from samecar.llm import corpus
from samecar.llm.kernels import feistel
from samecar.sources.tables import COMPRESSION


def assign_shards(docs: DataFrame, num_shards: int, seed: int = 0) -> DataFrame:
    """Add `row_number`, `shard` (zero-based) and `slot` (consecutive from 0 within each shard) to `docs`.

    Shard sizes differ by at most one row. The result depends on the ids and `seed`, not on how `docs` is
    ordered or partitioned. Every row, including duplicates and rows with nulls, gets its own slot and is
    otherwise unchanged. Existing columns with the same names as the three new ones are replaced. Only `doc_id`
    is required, so a manifest can be built without shuffling any text.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    keyed_df = corpus.with_key(
        docs.select(F.col("doc_id").cast("long"), F.struct("*").alias("row"))
    )
    numbered_df, num_rows = corpus.assign_row_numbers(
        keyed_df.drop("doc_id"), ["key"], "row_number"
    )
    position = F.arrow_udf(feistel.permutation(num_rows, seed), "long")("row_number")
    new_columns = {
        "row_number": F.col("row_number"),
        "shard": (F.col("position") % num_shards).cast("int"),
        "slot": F.expr(f"position div {num_shards}"),
    }
    passthrough_columns = [
        F.col("row")[name].alias(name)
        for name in docs.columns
        if name.lower() not in new_columns
    ]
    return numbered_df.withColumn("position", position).select(
        *passthrough_columns,
        *(value.alias(name) for name, value in new_columns.items()),
    )


def row_number_at(
    shard: int, slot: int, num_rows: int, num_shards: int, seed: int = 0
) -> int:
    """Return the `row_number` that `assign_shards` maps to `shard` and `slot` in a corpus of `num_rows` rows."""
    return int(
        feistel.permute([slot * num_shards + shard], num_rows, seed, inverse=True)[0]
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write Parquet partitioned by shard to a new `path`. Reading a shard's files in name order gives slot order.

    Rows are range-partitioned by shard and slot, so a shard may be far larger than one task could write.
    """
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path, compression=COMPRESSION)
