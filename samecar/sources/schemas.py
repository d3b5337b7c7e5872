"""Input table schemas and column mappings for ingested source data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType, StructField, StructType

from samecar.functions.numbers import cast_whole_number

_RESULTS = """
    result_id bigint, race_id bigint, driver_id bigint, constructor_id bigint, car_number int, grid int,
    finish_position int, position_text string, position_order int, points double, laps int, time_text string,
    milliseconds bigint, fastest_lap int, fastest_lap_time string, status_id bigint
"""
SCHEMAS = {
    "results": _RESULTS,
    "sprint_results": _RESULTS,
    "lap_times": """
        race_id bigint, driver_id bigint, lap int, track_position int, time_text string, milliseconds bigint,
        logged_at timestamp_ntz
    """,
    "lap_corrections": """
        correction_id bigint, race_id bigint, driver_id bigint, lap int, milliseconds bigint, voided boolean,
        issued_at timestamp_ntz, reason string
    """,
    "drivers": "driver_id bigint, driver_ref string, forename string, surname string, dob date",
    "races": "race_id bigint, series_id bigint, season int, circuit_id bigint, race_date date",
    "circuits": "circuit_id bigint, country string",
}

# Source headers are the camelCase form of the internal column names, with these exceptions.
_RESULT_HEADERS = {
    "car_number": "number",
    "finish_position": "position",
    "time_text": "time",
}
_IRREGULAR_HEADERS = {
    "results": _RESULT_HEADERS,
    "sprint_results": _RESULT_HEADERS,
    "lap_times": {"track_position": "position", "time_text": "time"},
    "races": {"season": "year", "race_date": "date"},
}
# Assigned to all races when the source has no `seriesId` column.
DEFAULT_SERIES_ID = 1


def conform_to_schema(df: DataFrame, table_name: str) -> DataFrame:
    """Rename and cast an ingested table's columns to the internal schema; return any other table unchanged.

    Ingestion infers column types from the data, so one malformed value makes the whole column a string. Such
    values become null here, as do ids, counts and durations that are not whole numbers.
    """
    if table_name not in SCHEMAS or not any(
        column.endswith("Id") for column in df.columns
    ):
        return df
    target_fields = {
        _get_source_header(table_name, field.name): field
        for field in StructType.fromDDL(SCHEMAS[table_name])
    }
    columns = [
        _cast_field(df.schema[header], field.dataType).alias(field.name)
        for header, field in target_fields.items()
        if header in df.columns
    ]
    if table_name == "races" and "seriesId" not in df.columns:
        columns.append(F.lit(DEFAULT_SERIES_ID).cast("bigint").alias("series_id"))
    return df.select(*columns)


def _get_source_header(table_name: str, column: str) -> str:
    first, *rest = column.split("_")
    return _IRREGULAR_HEADERS.get(table_name, {}).get(
        column, first + "".join(map(str.capitalize, rest))
    )


def _cast_field(field: StructField, target_type: DataType) -> Column:
    if isinstance(target_type, IntegralType):
        return cast_whole_number(field.name, field.dataType)
    return F.col(field.name).cast("string").try_cast(target_type)
