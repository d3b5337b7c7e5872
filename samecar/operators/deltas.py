"""Compute time gaps between teammates from race entries and lap times, and aggregate them into career edges.

Teammates are compared only over the laps that every car in their team completed, the team's *lap cap*. A gap is
the driver's time minus the rival's, so negative means faster.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from samecar.keys import ENTRY_KEYS, LAP_KEYS, PAIR_KEYS, DRIVER_RACE_KEYS, TEAM_KEYS
from samecar.operators.blocks import BLOCK_LAPS, aggregate_lap_blocks, per_slot
from samecar.operators.pairing import pair_drivers, with_group_size, with_reversed_pairs
from samecar.runtime import materialize


def _team_rows(results: DataFrame) -> DataFrame:
    return results.filter("race_id IS NOT NULL AND constructor_id IS NOT NULL")


def distinct_entries(results: DataFrame) -> DataFrame:
    """Return the distinct (`race_id`, `constructor_id`, `driver_id`) rows, dropping any with a null key."""
    return (
        results.select(*ENTRY_KEYS)
        .filter(" AND ".join(f"{key} IS NOT NULL" for key in ENTRY_KEYS))
        .distinct()
    )


def comparable_laps(results: DataFrame) -> DataFrame:
    """Return each distinct entry with its lap cap as `laps`: the fewest laps completed by any car in its team.

    `group_size` is the team's row count, which `pair_drivers` requires.
    """
    lap_cap = F.expr("bigint(min(laps)) AS laps")
    group_size = F.expr("count(*) AS group_size")
    return distinct_entries(results).join(
        _team_rows(results).groupBy(*TEAM_KEYS).agg(lap_cap, group_size), TEAM_KEYS
    )


def teammate_pairs(results: DataFrame) -> DataFrame:
    """Return each team's ordered driver pairs, with or without lap times, and its lap cap as `laps`."""
    return pair_drivers(comparable_laps(results), TEAM_KEYS).select(
        *TEAM_KEYS, *PAIR_KEYS, "laps"
    )


def race_pairs(results: DataFrame) -> DataFrame:
    """Return each ordered pair of teammates once per race, even if two teams entered both drivers."""
    return teammate_pairs(results).select("race_id", *PAIR_KEYS).distinct()


def first_entry_pairs(results: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return teammate pairs with both drivers' `columns`, deduplicating entries by the lowest `result_id`."""
    first_values = [F.expr(f"min_by({name}, result_id) AS {name}") for name in columns]
    entries = _team_rows(results).groupBy(*ENTRY_KEYS).agg(*first_values)
    return pair_drivers(with_group_size(entries, TEAM_KEYS), TEAM_KEYS, columns)


def timed_entries(entries: DataFrame, lap_times: DataFrame) -> DataFrame:
    """Add `comparable_ms`, the total time up to the lap cap, to the entries from `comparable_laps`.

    Entries with no positive cap or no lap time within it are dropped. Lap rows are summed without deduplication
    or outlier removal. Each block stores the cumulative time per slot in `elapsed`, so laps can be aggregated
    before the caps are known. An entry joins only to the block containing its cap, so the slots are shuffled only
    once; other blocks contribute just their totals.
    """
    elapsed = per_slot("sum(if(slot <= {0}, milliseconds, NULL))")
    blocks = aggregate_lap_blocks(
        lap_times.dropna(subset=LAP_KEYS), DRIVER_RACE_KEYS, elapsed=elapsed
    )
    lap_caps = entries.filter("laps > 0").selectExpr(
        "*", f"laps - (laps - 1) % {BLOCK_LAPS} AS first_lap"
    )
    window = f"PARTITION BY {', '.join(DRIVER_RACE_KEYS)} ORDER BY first_lap"
    return (
        blocks.join(lap_caps, [*DRIVER_RACE_KEYS, "first_lap"], "full")
        .selectExpr(
            "*",
            f"elapsed[{BLOCK_LAPS - 1}] AS block_ms",
            "elapsed[int(laps - first_lap)] AS last_ms",
        )
        # A driver entered by several teams can have several caps in one block. Avoid double-counting that block.
        .withColumn(
            "block_ms",
            F.expr(f"if(lag(first_lap) OVER ({window}) = first_lap, NULL, block_ms)"),
        )
        .selectExpr(
            "*",
            f"sum(block_ms) OVER ({window} RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier_ms",
        )
        .selectExpr(
            *entries.columns,
            "coalesce(earlier_ms + last_ms, earlier_ms, last_ms) AS comparable_ms",
        )
        .filter("laps IS NOT NULL AND comparable_ms IS NOT NULL")
    )


def comparable_times(results: DataFrame, lap_times: DataFrame) -> DataFrame:
    """Return every entry with its lap cap, `laps`, and its total time over those laps (null if it has none)."""
    entries = comparable_laps(results)
    times = timed_entries(entries, lap_times).select(*ENTRY_KEYS, "comparable_ms")
    return entries.join(times, ENTRY_KEYS, "left").drop("group_size")


def deltas_between(times: DataFrame) -> DataFrame:
    """Compute `delta_ms` for each team and ordered driver pair from the output of `timed_entries`."""
    return pair_drivers(times, TEAM_KEYS, ["comparable_ms"]).selectExpr(
        *TEAM_KEYS,
        *PAIR_KEYS,
        "comparable_ms - rival_comparable_ms AS delta_ms",
        "laps",
    )


def race_deltas(results: DataFrame, lap_times: DataFrame) -> DataFrame:
    """Return per-race teammate gaps as (`race_id`, `constructor_id`, `driver_id`, `rival_id`, `delta_ms`, `laps`)."""
    return deltas_between(timed_entries(comparable_laps(results), lap_times))


def pooled(deltas: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum `laps` and `delta_ms` by `keys`. Integer sums are exact, so these totals can be merged later."""
    return deltas.groupBy(*keys).agg(
        F.expr("sum(laps) AS laps"), F.expr("sum(delta_ms) AS delta_ms")
    )


def per_lap(totals: DataFrame) -> DataFrame:
    """Replace the summed `delta_ms` with `delta_per_lap`."""
    return totals.selectExpr("* EXCEPT (delta_ms)", "delta_ms / laps AS delta_per_lap")


def teammate_edges(deltas: DataFrame) -> DataFrame:
    """Return career gaps as *edges* (`driver_id`, `rival_id`, `laps`, `delta_per_lap`), in both directions."""
    return per_lap(pooled(deltas, PAIR_KEYS))


def edges_with_errors(deltas: DataFrame) -> DataFrame:
    """Return the edges with their `comparisons`, the `standard_error` of the gap and their `extreme_race_id`."""
    pair_deltas = materialize(deltas.filter("driver_id < rival_id"))
    edge_stats = (
        pair_deltas.join(teammate_edges(pair_deltas).drop("laps"), PAIR_KEYS)
        .groupBy(*PAIR_KEYS, "delta_per_lap")
        .agg(
            F.expr("count(*) AS comparisons"),
            F.expr("sum(laps) AS laps"),
            F.expr("sum(pow(delta_ms - delta_per_lap * laps, 2)) AS squares"),
            F.expr(
                "min_by(race_id, struct(-abs(delta_ms), race_id)) AS extreme_race_id"
            ),
        )
        .selectExpr(
            *PAIR_KEYS,
            "laps",
            "comparisons",
            "delta_per_lap",
            "sqrt(try_divide(squares * comparisons, comparisons - 1)) / laps AS standard_error",
            "extreme_race_id",
        )
    )
    return with_reversed_pairs(edge_stats, ["delta_per_lap"])
