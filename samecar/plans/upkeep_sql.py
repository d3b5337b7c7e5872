"""DuckDB reference queries for the jobs in `upkeep`, written as full rebuilds."""

from samecar.plans import inputs_sql as shared

MERGE_LAP_CORRECTIONS = """
WITH winners AS (
    SELECT * FROM lap_corrections
    QUALIFY row_number() OVER (
        PARTITION BY race_id, driver_id, lap ORDER BY issued_at DESC NULLS LAST, correction_id DESC
    ) = 1
)
SELECT race_id, driver_id, lap, if(correction_id IS NULL, l.milliseconds, w.milliseconds) AS milliseconds,
       correction_id
FROM (SELECT DISTINCT * FROM main.lap_times) l FULL JOIN winners w USING (race_id, driver_id, lap)
WHERE voided IS NOT TRUE
"""

_TOTALS = f"""{shared.RACE_DELTAS}
SELECT driver_id, rival_id, sum(laps) AS laps, sum(delta_ms) AS ms FROM deltas GROUP BY ALL"""

REFRESH_CORRECTED_DELTAS = f"""
SELECT driver_id, rival_id,
       CASE WHEN o.laps IS NULL THEN 'added' WHEN n.laps IS NULL THEN 'removed'
            WHEN o.laps = n.laps AND o.ms = n.ms THEN 'same' ELSE 'changed' END AS outcome,
       o.laps::BIGINT AS old_laps, o.ms / o.laps AS old_delta_per_lap,
       n.laps::BIGINT AS new_laps, n.ms / n.laps AS new_delta_per_lap
FROM (WITH lap_times AS (SELECT DISTINCT * FROM main.lap_times), {_TOTALS}) o
FULL JOIN (WITH lap_times AS ({MERGE_LAP_CORRECTIONS}), {_TOTALS}) n USING (driver_id, rival_id)
"""

APPEND_SEASON_DELTAS = f"""
WITH {shared.RACE_DELTAS}
SELECT driver_id, rival_id, sum(laps)::BIGINT AS laps, sum(delta_ms) / sum(laps) AS delta_per_lap,
       sum(if(season = (SELECT max(season) FROM races), laps, 0))::BIGINT AS added_laps
FROM deltas JOIN races USING (race_id) GROUP BY driver_id, rival_id
"""
