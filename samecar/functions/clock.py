"""Parse clock-formatted duration strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# M:SS.fff or H:MM:SS.fff, with one or two digits in the leading field.
CLOCK_PATTERN = r"^[0-9]{1,2}(:[0-5][0-9]){1,2}\.[0-9]{3}\z"


def clock_to_ms(text: str) -> Column:
    """Trim and parse a duration such as `1:31.204` or `1:02:03.456` to milliseconds. Return null if malformed."""
    trimmed = F.trim(F.expr(text))
    # With the separators removed, both formats parse as the decimal number HHMMSSfff.
    digits = F.replace(F.replace(trimmed, F.lit(":")), F.lit(".")).cast("bigint")
    hours = F.floor(digits / 10_000_000)
    minutes = F.floor(digits / 100_000) % 100
    return F.when(
        trimmed.rlike(CLOCK_PATTERN), (hours * 60 + minutes) * 60_000 + digits % 100_000
    )
