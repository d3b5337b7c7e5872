"""Normalize people's names for matching."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_name(name: str) -> Column:
    """Trim and lowercase a name and strip its accents."""

    # Spark has no built-in function for Unicode decomposition.
    @F.arrow_udf("string")
    def strip_accents(texts: pa.Array) -> pa.Array:
        return pc.replace_substring_regex(pc.utf8_normalize(texts, "NFD"), r"\p{M}", "")

    return strip_accents(F.expr(f"lower(trim({name}))"))
