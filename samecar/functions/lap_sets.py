"""SQL expressions for bitsets of lap numbers, stored as 64-bit words. Lap 1 is bit 0 of word 0.

A bitset can be built with a regular `bit_or` aggregation and is unaffected by duplicate laps.
"""

from __future__ import annotations

LAPS_PER_WORD = 64
LAP_WORD = "shiftright(lap - 1L, 6)"
LAP_BIT = "shiftleft(1L, int((lap - 1L) & 63))"


def lap_mask_up_to(last_lap: str) -> str:
    """Return SQL for the bitmask of laps 1 to `last_lap` at word index `word`. The mask is 0 if `last_lap` is null."""
    return f"""CASE WHEN word < 0 OR coalesce({last_lap}, 0) <= {LAPS_PER_WORD} * word THEN 0L
                    WHEN {last_lap} >= {LAPS_PER_WORD} * (word + 1) THEN -1L
                    ELSE ~shiftleft(-1L, int({last_lap} - {LAPS_PER_WORD} * word)) END"""


def count_leading_laps(bits: str) -> str:
    """Return SQL that counts the laps before the first missing lap in `bits`, i.e. its trailing 1 bits."""
    return f"length(regexp_extract(bin({bits}), '1*$', 0))"
