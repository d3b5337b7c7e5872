"""Lookups between driver ids and short names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from samecar.operators import lookup
from samecar.plans import inputs
from samecar.sources.tables import load_table, load_tables


def driver_ids(spark: SparkSession, root: str) -> DataFrame:
    """List the id of every registered driver, for use in defining cohorts."""
    return lookup.driver_ids(load_table(spark, root, "drivers"))


def resolve_ids(spark: SparkSession, root: str) -> DataFrame:
    """Resolve each request's driver names to ids, so misspellings can be fixed before running comparisons.

    Names must match exactly. A name shared by several drivers resolves to the lowest id.

    Returns one row per request with `from_id` and `to_id` (null for an unknown name) and the search `depth`.
    """
    return inputs.requests(spark, root)


def resolve_refs(spark: SparkSession, root: str) -> DataFrame:
    """Look up each cohort member's `driver_ref`, which is null if the id is unknown or has no name."""
    cohorts, drivers = load_tables(spark, root, "cohorts", "drivers")
    return lookup.resolve_refs(
        cohorts.select("cohort_id", "driver_id").distinct(), drivers
    )
