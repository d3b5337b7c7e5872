"""Streaming jobs that read from `inbox`, which contains one directory of Parquet files per feed.

Without a trigger `interval`, a job processes the available data, stops and returns its output table, so it can
run on a schedule. With an interval, such as '30 seconds', it runs until it is stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from samecar.sources.edges import load_edges
from samecar.sources.tables import load_table
from samecar.streaming import monitors, teammates
from samecar.streaming.feeds import read_feed


def stream_lap_ingest(
    spark: SparkSession, inbox: str, out: str, interval: str | None = None
) -> DataFrame:
    """Ingest and deduplicate the lap feed, whose records can arrive weeks late.

    Laps numbered 1 or higher with a positive duration go to `accepted_laps`, and all others to `rejected_laps`.

    Returns one row per race, with both lap counts and the `drivers` and `total_ms` of the accepted laps.
    """
    monitors.land_laps(
        read_feed(spark, inbox, "lap_times"), out, interval
    ).awaitTermination()
    return monitors.summarize_landed_laps(spark, out)


def stream_feed_windows(
    spark: SparkSession, inbox: str, out: str, interval: str | None = None
) -> DataFrame:
    """Compute health metrics for each race's lap feed in ten-minute windows of logging time.

    Late rows update their window in the `feed_windows` table. Duplicates are counted, as they are part of the feed.

    Returns one row per race and `window_start`, with `lap_rows`, `bad_rows` (rows without a positive duration),
    and the `fastest_ms` and `mean_ms` of the valid rows.
    """
    monitors.watch_feed(
        read_feed(spark, inbox, "lap_times"), out, interval
    ).awaitTermination()
    return monitors.feed_windows(spark, out).read()


def stream_pace_alerts(
    spark: SparkSession, inbox: str, out: str, interval: str | None = None
) -> DataFrame:
    """Emit an alert when a lap time exceeds 1.25 times the median of the driver's previous three laps.

    Each alert is appended to `pace_alerts` once, by the micro-batch in which the last of those four laps arrives.

    Returns one row per alert, with the lap, its `milliseconds` and `baseline_ms` (the median).
    """
    monitors.alert_on_pace(
        read_feed(spark, inbox, "lap_times"), out, interval
    ).awaitTermination()
    return monitors.pace_alerts(spark, out).read()


def stream_lap_corrections(
    spark: SparkSession, inbox: str, out: str, interval: str | None = None
) -> DataFrame:
    """Maintain the latest correction for each lap in `lap_rulings`, handling out-of-order arrivals.

    Returns one row per corrected lap, with the latest correction's `correction_id`, `voided` and `milliseconds`,
    and the number of distinct `corrections` received.
    """
    monitors.track_rulings(
        read_feed(spark, inbox, "lap_corrections"), out, interval
    ).awaitTermination()
    return monitors.lap_rulings(spark, out).read()


def stream_teammate_deltas(
    spark: SparkSession, root: str, inbox: str, out: str, interval: str | None = None
) -> DataFrame:
    """Incrementally update the edges under `out` to match a full batch build, without rereading earlier laps.

    Race entries are read from the `results` table under `root`.

    Returns one row per ordered pair, with `laps` and `delta_per_lap`.
    """
    results = load_table(spark, root, "results")
    teammates.track_edges(
        read_feed(spark, inbox, "lap_times"), results, out, interval
    ).awaitTermination()
    return load_edges(spark, out)


def stream_live_gaps(
    spark: SparkSession, root: str, inbox: str, out: str, interval: str | None = None
) -> DataFrame:
    """Maintain the per-race gap between teammates in `live_gaps`, for a live timing screen.

    A lap is included once both drivers have a time for it. Race entries are read from `results` under `root`.

    Returns one row per race and pair (lower id first), with `matched_laps`, `last_lap`, the cumulative `gap_ms`
    and `laps_faster` (the number of laps on which the first driver was faster).
    """
    results = load_table(spark, root, "results")
    teammates.track_live_gaps(
        read_feed(spark, inbox, "lap_times"), results, out, interval
    ).awaitTermination()
    return teammates.live_gaps(spark, out).read()


def stream_team_readiness(
    spark: SparkSession, inbox: str, out: str, interval: str | None = None
) -> DataFrame:
    """Flag a team in `team_readiness` once all its laps have arrived, since partial data gives incorrect gaps.

    Results and laps are both streams and may arrive in either order.

    Returns one row per race and constructor, with `cars`, `cap_laps`, `complete_cars` (cars timed on every lap up
    to that cap) and `ready` (true when there are at least two cars and all are complete).
    """
    results, laps = (read_feed(spark, inbox, feed) for feed in ("results", "lap_times"))
    teammates.track_readiness(results, laps, out, interval).awaitTermination()
    return teammates.team_readiness(spark, out).read()
