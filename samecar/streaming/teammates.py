"""Streaming jobs that combine the lap feed with race results: career gaps, live gaps and comparison readiness."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from samecar.functions.lap_sets import LAP_BIT, LAP_WORD, lap_mask_up_to
from samecar.keys import ENTRY_KEYS, PAIR_KEYS, DRIVER_RACE_KEYS, TEAM_KEYS
from samecar.operators import deltas
from samecar.operators.laps import TIMED_LAP_CONDITION, key_by_pair
from samecar.runtime import materialize
from samecar.sources.commits import KeyedTable
from samecar.sources.edges import LAP_FEED
from samecar.sources.stores import RevisableEdges
from samecar.streaming.feeds import start


def live_gaps(spark: SparkSession, out: str) -> KeyedTable:
    """Return the table that `track_live_gaps` writes under `out`."""
    return KeyedTable(spark, out, "live_gaps", ["race_id", *PAIR_KEYS])


def team_readiness(spark: SparkSession, out: str) -> KeyedTable:
    """Return the table that `track_readiness` writes under `out`."""
    return KeyedTable(spark, out, "team_readiness", TEAM_KEYS)


def track_edges(
    laps: DataFrame, results: DataFrame, out: str, interval: str | None = None
) -> StreamingQuery:
    """Incrementally update the edge table to match a batch build over the static `results` and all laps so far.

    The state is two sums per team and pair. A race's lap cap is part of the grouping key, so it is counted once even
    if the laps span several batches. Each batch applies only the changes from its races to the stored totals.
    """
    pairs = materialize(deltas.teammate_pairs(results).filter("laps > 0"))
    race_deltas = (
        key_by_pair(laps, pairs, "milliseconds")
        .filter("lap <= laps")
        .groupBy(*TEAM_KEYS, *PAIR_KEYS, "laps")
        .agg(F.expr("sum(driver_ms) - sum(rival_ms) AS delta_ms"))
        .filter("delta_ms IS NOT NULL")
    )
    return start(
        race_deltas,
        out,
        "track_edges",
        RevisableEdges(laps.sparkSession, out, LAP_FEED).revise,
        interval,
    )


def track_live_gaps(
    laps: DataFrame, results: DataFrame, out: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain `live_gaps`: the cumulative gap per race and pair, over the laps where both drivers have a time.

    The state is the set of laps per race and pair, which deduplicates repeated records.
    """
    lap_map_expr = (
        "map_from_entries(collect_set(if({0} IS NULL, NULL, struct(lap, {0}))))".format
    )
    gaps_expr = f"map_zip_with({lap_map_expr('driver_ms')}, {lap_map_expr('rival_ms')}, (lap_no, own, rival) -> own - rival)"
    running_gaps = (
        key_by_pair(
            laps.filter(TIMED_LAP_CONDITION),
            materialize(deltas.race_pairs(results)),
            "milliseconds",
        )
        .groupBy("race_id", *PAIR_KEYS)
        .agg(
            F.expr(f"map_filter({gaps_expr}, (lap_no, gap) -> gap IS NOT NULL) AS gaps")
        )
        .selectExpr(
            "race_id",
            *PAIR_KEYS,
            "bigint(size(gaps)) AS matched_laps",
            "array_max(map_keys(gaps)) AS last_lap",
            "aggregate(map_values(gaps), 0L, (total, gap) -> total + gap) AS gap_ms",
            "bigint(size(map_filter(gaps, (lap_no, gap) -> gap < 0))) AS laps_faster",
        )
    )
    gap_table = live_gaps(laps.sparkSession, out)

    def write_batch(batch_df: DataFrame, label: str) -> None:
        gap_table.upsert(batch_df.filter("matched_laps > 0"), label)

    return start(running_gaps, out, "track_live_gaps", write_batch, interval)


def track_readiness(
    results: DataFrame, laps: DataFrame, out: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain `team_readiness`: whether each team has at least two cars, all timed on every lap up to its lap cap.

    Both inputs are streams and can arrive in either order. A late result can lower a cap or add a car, so a
    stream-stream join would have to retain every lap. Instead, the state holds two kinds of facts per driver and
    race: entries by constructor, and a bitmap of timed laps. Each batch recomputes only the affected races.
    """
    entries = results.filter("constructor_id IS NOT NULL").selectExpr(
        *DRIVER_RACE_KEYS, "true AS is_entry", "constructor_id AS item", "laps"
    )
    lap_bits = laps.filter(TIMED_LAP_CONDITION).selectExpr(
        *DRIVER_RACE_KEYS,
        "false AS is_entry",
        f"{LAP_WORD} AS item",
        f"{LAP_BIT} AS timed",
    )
    fact_table = KeyedTable(
        laps.sparkSession, out, "run_facts", [*DRIVER_RACE_KEYS, "is_entry", "item"]
    )
    team_table = team_readiness(laps.sparkSession, out)
    facts = (
        entries.unionByName(lap_bits, allowMissingColumns=True)
        .groupBy(*fact_table.keys)
        .agg(F.expr("min(laps) AS laps"), F.expr("bit_or(timed) AS timed"))
    )

    def write_batch(batch_df: DataFrame, label: str) -> None:
        affected_races = fact_table.upsert(batch_df, label).select("race_id")
        team_table.upsert(
            _compute_team_status(materialize(fact_table.read(affected_races))), label
        )

    return start(facts, out, "track_readiness", write_batch, interval)


def _compute_team_status(facts: DataFrame) -> DataFrame:
    entries = facts.filter("is_entry").selectExpr(
        *DRIVER_RACE_KEYS, "item AS constructor_id", "laps"
    )
    lap_bitmaps = facts.filter("NOT is_entry").selectExpr(
        *DRIVER_RACE_KEYS, "item AS word", "timed"
    )
    return (
        entries.join(
            entries.groupBy(*TEAM_KEYS).agg(F.expr("min(laps) AS cap_laps")), TEAM_KEYS
        )
        .join(lap_bitmaps, DRIVER_RACE_KEYS, "left")
        .groupBy(*ENTRY_KEYS, "cap_laps")
        .agg(
            F.expr(
                f"sum(bit_count(timed & {lap_mask_up_to('cap_laps')})) AS timed_laps"
            )
        )
        .groupBy(*TEAM_KEYS, "cap_laps")
        .agg(
            F.expr("count(*) AS cars"),
            F.expr(
                "count_if(cap_laps >= 1 AND timed_laps = cap_laps) AS complete_cars"
            ),
        )
        .selectExpr(
            *TEAM_KEYS,
            "cars",
            "cap_laps",
            "complete_cars",
            "cars >= 2 AND complete_cars = cars AS ready",
        )
    )
