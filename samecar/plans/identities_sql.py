"""DuckDB SQL equivalents of the jobs in `identities`."""

from samecar.plans import inputs_sql as shared

DRIVER_IDS = "SELECT driver_id FROM drivers"

RESOLVE_IDS = f"WITH {shared.REQUESTS} SELECT * FROM requests"

RESOLVE_REFS = "SELECT DISTINCT cohort_id, driver_id, driver_ref FROM cohorts LEFT JOIN drivers USING (driver_id)"
