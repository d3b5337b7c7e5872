"""Parse and validate hand-timed lap sheets: CSV files with varying layouts that may contain malformed lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from samecar.functions.csv_fields import has_unclosed_quote, split_fields
from samecar.keys import LAP_KEYS
from samecar.runtime import materialize

# Required source headers, mapped to internal column names.
REQUIRED_COLUMNS = {
    "raceId": "race_id",
    "driverId": "driver_id",
    "lap": "lap",
    "milliseconds": "milliseconds",
}
LAP_COLUMNS = [*REQUIRED_COLUMNS.values(), "remark"]


def validate_lines(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Return each non-empty line with a validation `verdict` and, if it parses, its typed `LAP_COLUMNS`.

    `headers` has columns (`file_path`, `header_line`) and `lines` has (`line_id`, `file_path`, `line_text`).
    The verdict is the first match among 'bad_shape', 'missing_value', 'bad_number', 'repeat' (a duplicate of
    a lap on an earlier line of any sheet) and 'accepted'.
    """
    parsed = materialize(_parse_lines(headers, lines))
    first_occurrences = (
        parsed.filter("fault IS NULL")
        .groupBy(*LAP_KEYS)
        .agg(F.expr("min(line_id) AS line_id"))
    )
    return parsed.join(
        first_occurrences.selectExpr("line_id", "true AS is_first"), "line_id", "left"
    ).selectExpr(
        "line_id",
        "file_path",
        "line_text",
        "coalesce(fault, if(is_first, 'accepted', 'repeat')) AS verdict",
        *LAP_COLUMNS,
    )


def _parse_lines(headers: DataFrame, lines: DataFrame) -> DataFrame:
    required_columns = list(REQUIRED_COLUMNS.values())
    any_missing = " OR ".join(f"{name} IS NULL" for name in required_columns)
    all_positive = " AND ".join(
        f"{name} RLIKE '^(?!0+$)[0-9]{{1,18}}\\\\z'" for name in required_columns
    )
    return (
        lines.filter("line_text != ''")
        .join(
            headers.select("file_path", split_fields("header_line").alias("header")),
            "file_path",
        )
        .withColumns(
            {
                "fields": split_fields("line_text"),
                "unclosed": has_unclosed_quote("line_text"),
            }
        )
        .selectExpr(
            "*",
            *(
                f"get(fields, int(array_position(header, '{source_name}')) - 1) AS {target_name}"
                for source_name, target_name in {
                    **REQUIRED_COLUMNS,
                    "remark": "remark",
                }.items()
            ),
        )
        .selectExpr(
            "*",
            f"""CASE WHEN unclosed OR size(fields) != size(header) THEN 'bad_shape'
                     WHEN {any_missing} THEN 'missing_value'
                     WHEN NOT ({all_positive}) THEN 'bad_number' END AS fault""",
        )
        .selectExpr(
            "line_id",
            "file_path",
            "line_text",
            "fault",
            *(
                f"if(fault IS NULL, try_cast({name} AS bigint), NULL) AS {name}"
                for name in required_columns
            ),
            "if(fault IS NULL, remark, NULL) AS remark",
        )
    )
