"""Read the feeds, which arrive as Parquet files in an inbox directory, and start streaming queries on them."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from samecar.sources.schemas import SCHEMAS

FILES_PER_BATCH = 1_000

STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the row count requires a lookup before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_feed(
    spark: SparkSession, inbox: str, feed: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream the files that arrive in `<inbox>/<feed>`, with the feed's declared schema."""
    reader = spark.readStream.schema(SCHEMAS[feed]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(f"{inbox}/{feed}")


def start(
    stream_df: DataFrame,
    out: str,
    name: str,
    write_batch: Callable[[DataFrame, str], object],
    interval: str | None,
) -> StreamingQuery:
    """Start a query that calls `write_batch` with each micro-batch's updated rows and a replay-stable label.

    Triggers every `interval`, such as '30 seconds'. Without an interval, processes the available data and stops.
    """
    writer = (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", f"{out}/checkpoints/{name}")
        .foreachBatch(
            lambda batch_df, batch_id: write_batch(batch_df, f"batch-{batch_id}")
        )
        .trigger(
            **({"processingTime": interval} if interval else {"availableNow": True})
        )
    )
    # A query copies the session config when it starts, so these defaults can be unset afterwards.
    conf = stream_df.sparkSession.conf
    defaults = {
        key: value
        for key, value in STATE_SETTINGS.items()
        if conf.get(key, None) is None
    }
    try:
        for key, value in defaults.items():
            conf.set(key, value)
        return writer.start()
    finally:
        for key in defaults:
            conf.unset(key)
