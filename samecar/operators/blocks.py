"""Pack laps into fixed-size blocks to reduce shuffle volume.

The lap table is by far the largest table, and a driver's laps are stored close together, so scan tasks
aggregate `BLOCK_LAPS` consecutive lap numbers into one row, with an array that has one *slot* per lap. Joins and
windows then shuffle about a tenth as many rows, and a heavily duplicated lap does not become a hot key.

Slot `i` of a block corresponds to lap `first_lap + i`. Blocks start at laps 1, 17, 33 and so on.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_LAPS = 16
SLOT = f"int(pmod(lap - 1L, {BLOCK_LAPS}))"


def per_slot(template: str, slots: Iterable[int] = range(BLOCK_LAPS)) -> str:
    """Return a SQL array expression with one element per slot, substituting its index for `{0}` in `template`.

    Unlike higher-order functions such as `transform`, the unrolled expression supports code generation.
    """
    return f"array({', '.join(template.format(slot) for slot in slots)})"


def slot_sum(array_col: str, last_slot: str | int = BLOCK_LAPS - 1) -> str:
    """Return a SQL expression that sums `array_col` up to and including `last_slot`, treating nulls as 0."""
    terms = (
        f"if({slot} <= {last_slot}, coalesce({array_col}[{slot}], 0), 0)"
        for slot in range(BLOCK_LAPS)
    )
    return f"({' + '.join(terms)})"


def aggregate_lap_blocks(
    laps: DataFrame, keys: Sequence[str], **aggregates: str
) -> DataFrame:
    """Group laps by `keys` and `first_lap` and compute the named SQL aggregates, which may reference `slot`."""
    return (
        laps.selectExpr("*", f"{SLOT} AS slot")
        .groupBy(*keys, F.expr("bigint(lap) - slot AS first_lap"))
        .agg(*(F.expr(f"{sql} AS {name}") for name, sql in aggregates.items()))
    )


def explode_lap_blocks(
    blocks: DataFrame, where: str = "milliseconds IS NOT NULL"
) -> DataFrame:
    """Explode the `durations` array into (`lap`, `milliseconds`) rows, keeping the slots that satisfy `where`."""
    return (
        blocks.selectExpr(
            "* EXCEPT (durations)", "posexplode(durations) AS (slot, milliseconds)"
        )
        .filter(where)
        .selectExpr("* EXCEPT (slot)", "int(first_lap + slot) AS lap")
    )
