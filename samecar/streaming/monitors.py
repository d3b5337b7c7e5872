"""Single-feed streaming jobs: lap ingestion, feed monitoring, slow-lap alerts and correction tracking."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from samecar.functions.lap_sets import LAP_BIT, LAP_WORD
from samecar.keys import LAP_KEYS, DRIVER_RACE_KEYS
from samecar.operators.blocks import BLOCK_LAPS, SLOT, per_slot
from samecar.operators.corrections import rulings
from samecar.operators.laps import SLOT_DURATION, SLOW_RATIO, TIMED_LAP_CONDITION
from samecar.runtime import materialize_measured, passing_steps, task_count
from samecar.sources.commits import AppendTable, KeyedTable
from samecar.streaming.feeds import start

FEED_WINDOW = "10 minutes"
# A lap's baseline is the median duration of the three preceding laps.
BASELINE_LAPS = 3
# Key of one word in a driver's per-race lap bitmap. `null_keys` distinguishes a null race, driver or lap from 0.
LAP_SET = ["race", "driver", "word", "null_keys"]
LEAST_LAPS_PER_TASK = 50_000
MOST_LAPS_PER_TASK = 1_000_000


def accepted_laps(spark: SparkSession, out: str) -> AppendTable:
    """Return the table of valid laps that `land_laps` writes under `out`."""
    return AppendTable(spark, out, "accepted_laps")


def rejected_laps(spark: SparkSession, out: str) -> AppendTable:
    """Return the quarantine table that `land_laps` writes under `out`."""
    return AppendTable(spark, out, "rejected_laps")


def feed_windows(spark: SparkSession, out: str) -> KeyedTable:
    """Return the table that `watch_feed` writes under `out`."""
    return KeyedTable(spark, out, "feed_windows", ["race_id", "window_start"])


def pace_alerts(spark: SparkSession, out: str) -> AppendTable:
    """Return the table that `alert_on_pace` writes under `out`."""
    return AppendTable(spark, out, "pace_alerts")


def lap_rulings(spark: SparkSession, out: str) -> KeyedTable:
    """Return the table that `track_rulings` writes under `out`."""
    return KeyedTable(spark, out, "lap_rulings", LAP_KEYS)


def land_laps(laps: DataFrame, out: str, interval: str | None = None) -> StreamingQuery:
    """Append each lap exactly once: to `accepted_laps` if it is timed, otherwise to `rejected_laps`.

    The `landed_laps` table stores one bit per ingested lap for deduplication. Each batch commits to it last, which
    makes replays idempotent: a replayed batch either finds its label there or overwrites its rows in both tables.
    """
    spark = laps.sparkSession
    accepted_table = accepted_laps(spark, out)
    rejected_table = rejected_laps(spark, out)
    landed_table = KeyedTable(spark, out, "landed_laps", LAP_SET)

    def write_batch(batch_df: DataFrame, label: str) -> None:
        if label in landed_table.labels():
            return
        with passing_steps(batch_df.sparkSession):
            new_laps = _filter_new_laps(batch_df, landed_table).persist()
            try:
                accepted_table.append(
                    new_laps.filter(TIMED_LAP_CONDITION).select(*batch_df.columns),
                    label,
                )
                rejected_table.append(
                    new_laps.filter(f"({TIMED_LAP_CONDITION}) IS NOT TRUE").select(
                        *batch_df.columns
                    ),
                    label,
                )
                landed_table.upsert(
                    new_laps.groupBy(*LAP_SET).agg(
                        F.expr("bit_or(bits | bit) AS bits")
                    ),
                    label,
                )
            finally:
                new_laps.unpersist()

    return start(laps, out, "land_laps", write_batch, interval)


def _filter_new_laps(batch_df: DataFrame, landed_table: KeyedTable) -> DataFrame:
    """Return the deduplicated laps not yet ingested, each with its `LAP_SET` key, its `bit` and the stored `bits`."""
    incoming_laps = batch_df.selectExpr(
        "*",
        "coalesce(race_id, 0) AS race",
        "coalesce(driver_id, 0) AS driver",
        f"coalesce({LAP_WORD}, 0) AS word",
        "int(race_id IS NULL) + 2 * int(driver_id IS NULL) + 4 * int(lap IS NULL) AS null_keys",
        f"coalesce({LAP_BIT}, 1) AS bit",
    )
    races, metrics = materialize_measured(
        incoming_laps.groupBy("race").count(), laps="coalesce(sum(count), 0)"
    )
    num_partitions = task_count(
        batch_df.sparkSession, metrics["laps"], LEAST_LAPS_PER_TASK, MOST_LAPS_PER_TASK
    )
    distinct_laps = incoming_laps.repartition(num_partitions, *LAP_SET).dropDuplicates(
        [*LAP_SET, "bit"]
    )
    if not landed_table.exists():
        return distinct_laps.selectExpr("*", "0L AS bits")
    landed_bitmaps = landed_table.read(races.select("race")).repartition(
        num_partitions, *LAP_SET
    )
    return (
        distinct_laps.join(landed_bitmaps.hint("merge"), LAP_SET, "left")
        .fillna(0, "bits")
        .filter("(bits & bit) = 0")
    )


def summarize_landed_laps(spark: SparkSession, out: str) -> DataFrame:
    """Return a per-race summary of the laps written by `land_laps`."""
    accepted_df = (
        accepted_laps(spark, out).read().select(*DRIVER_RACE_KEYS, "milliseconds")
    )
    return (
        accepted_df.unionByName(
            rejected_laps(spark, out).read().select("race_id"), allowMissingColumns=True
        )
        .groupBy("race_id")
        .agg(
            F.expr("count(milliseconds) AS accepted_laps"),
            F.expr("count_if(milliseconds IS NULL) AS rejected_laps"),
            F.expr("count(DISTINCT driver_id) AS drivers"),
            F.expr("coalesce(sum(milliseconds), 0) AS total_ms"),
        )
    )


def watch_feed(
    laps: DataFrame, out: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain `feed_windows`: metrics per race and tumbling `logged_at` window. Late rows update their window."""
    window_metrics = (
        laps.filter("logged_at IS NOT NULL")
        .selectExpr(
            "race_id",
            "logged_at",
            "if(milliseconds > 0, milliseconds, NULL) AS good_ms",
        )
        .groupBy("race_id", F.window("logged_at", FEED_WINDOW))
        .agg(
            F.expr("count(*) AS lap_rows"),
            F.expr("count_if(good_ms IS NULL) AS bad_rows"),
            F.expr("min(good_ms) AS fastest_ms"),
            F.expr("avg(good_ms) AS mean_ms"),
        )
        .selectExpr(
            "race_id", "window.start AS window_start", "* EXCEPT (race_id, window)"
        )
    )
    return start(
        window_metrics,
        out,
        "watch_feed",
        feed_windows(laps.sparkSession, out).upsert,
        interval,
    )


def alert_on_pace(
    laps: DataFrame, out: str, interval: str | None = None
) -> StreamingQuery:
    """Append to `pace_alerts` each lap slower than `SLOW_RATIO` times the median of the driver's previous three.

    The state is one row per driver, race and block of laps, with extra slots for the baseline of the block's first
    lap. Each slot also stores the timestamp of the batch that first filled it. Only the batch that fills the last
    of a lap's four slots can alert on it, so later duplicates and neighbouring laps do not repeat the alert.
    """
    slots = range(-BASELINE_LAPS, BLOCK_LAPS)
    blocks = (
        laps.filter(TIMED_LAP_CONDITION)
        .selectExpr(*LAP_KEYS, "milliseconds", "current_timestamp() AS batch_time")
        .selectExpr("*", f"explode(array({SLOT}, {SLOT} - {BLOCK_LAPS})) AS slot")
        .filter(f"slot >= {slots.start}")
        .groupBy(*DRIVER_RACE_KEYS, F.expr("bigint(lap) - slot AS first_lap"))
        .agg(
            F.expr(f"{per_slot(SLOT_DURATION, slots)} AS durations"),
            F.expr(
                f"{per_slot('min(if(slot = {0}, batch_time, NULL))', slots)} AS arrivals"
            ),
        )
    )
    lag_exprs = [f"durations[slot + {i}]" for i in range(BASELINE_LAPS)]
    median_expr = f"{' + '.join(lag_exprs)} - least({', '.join(lag_exprs)}) - greatest({', '.join(lag_exprs)})"
    alerts = (
        blocks.selectExpr(
            "*",
            f"posexplode(slice(durations, {BASELINE_LAPS + 1}, {BLOCK_LAPS})) AS (slot, ms)",
        )
        .selectExpr("*", f"{median_expr} AS baseline_ms")
        .filter(f"ms > {SLOW_RATIO}d * baseline_ms")
        .filter(
            f"array_contains(slice(arrivals, slot + 1, {BASELINE_LAPS + 1}), current_timestamp())"
        )
        .selectExpr(
            *DRIVER_RACE_KEYS,
            "int(first_lap + slot) AS lap",
            "ms AS milliseconds",
            "baseline_ms",
        )
    )
    return start(
        alerts,
        out,
        "alert_on_pace",
        pace_alerts(laps.sparkSession, out).append,
        interval,
    )


def track_rulings(
    corrections: DataFrame, out: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain `lap_rulings`: the effective correction for each corrected lap, regardless of arrival order."""
    current_rulings = rulings(
        corrections.drop("reason").dropDuplicates(["correction_id"])
    ).drop("issued_at")
    return start(
        current_rulings,
        out,
        "track_rulings",
        lap_rulings(corrections.sparkSession, out).upsert,
        interval,
    )
