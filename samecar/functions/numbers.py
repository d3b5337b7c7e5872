"""Column expressions for pace gap signs and strict integer casts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType, NumericType

# Gaps are rounded to this precision so that floating-point summation order cannot break a tie.
GAP_DECIMALS = 6


def gap_sign(gap: str) -> Column:
    """Return the sign of the rounded gap: -1 for faster, 1 for slower and 0 for a tie."""
    return F.expr(f"int(signum(round({gap}, {GAP_DECIMALS})))")


def cast_whole_number(value: str, data_type: DataType) -> Column:
    """Cast to bigint, returning null if the value is not a whole number. A plain cast would truncate 2.5 to 2."""
    if isinstance(data_type, IntegralType):
        return F.expr(f"bigint({value})")
    if isinstance(data_type, NumericType):
        return F.expr(f"if({value} % 1 = 0, try_cast({value} AS bigint), NULL)")
    return F.regexp_extract(
        F.expr(f"string({value})"), r"^([+-]?[0-9]+)(\.0*)?\z", 1
    ).try_cast("bigint")
