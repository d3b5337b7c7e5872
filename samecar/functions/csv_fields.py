"""Column expressions for parsing and validating raw CSV lines.

Spark's CSV parser pads, truncates or nulls malformed lines. These expressions leave the errors detectable.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Represents null in the downloaded files.
NULL_MARKER = r"\N"

# Possessive quantifiers prevent a stack overflow in the regex engine on long fields.
_FIELD_AND_COMMA = r'\G((?:[^",]++|"[^"]*+")*+),'


def has_unclosed_quote(line: str) -> Column:
    """Return whether the line contains an odd number of double quotes."""
    return F.expr(f"""(length({line}) - length(replace({line}, '"'))) % 2 = 1""")


def split_fields(line: str) -> Column:
    """Split a CSV line into an array of unquoted values. Empty fields and `NULL_MARKER` become null."""
    fields = F.regexp_extract_all(
        F.expr(f"concat({line}, ',')"), F.lit(_FIELD_AND_COMMA), 1
    )
    unquoted = F.transform(fields, _unquote)
    return F.transform(
        unquoted, lambda value: F.when(~value.isin("", NULL_MARKER), value)
    )


def _unquote(field: Column) -> Column:
    unescaped = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"') & field.endswith('"'), unescaped).otherwise(
        field
    )
