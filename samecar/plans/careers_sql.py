"""DuckDB reference queries for the `careers` jobs."""

from samecar.plans import inputs_sql as shared

DRIVER_TEAM_SPELLS = """
WITH entries AS (
    SELECT DISTINCT race_id, constructor_id, driver_id, race_date
    FROM results JOIN races USING (race_id) WHERE constructor_id IS NOT NULL
),
marked AS (
    SELECT *, constructor_id IS DISTINCT FROM lag(constructor_id) OVER career AS joins, row_number() OVER career AS n
    FROM entries WINDOW career AS (PARTITION BY driver_id ORDER BY race_date, race_id, constructor_id)
),
numbered AS (SELECT *, (sum(joins::INT) OVER (PARTITION BY driver_id ORDER BY n))::INT AS spell_no FROM marked)
SELECT driver_id, spell_no, constructor_id, min(race_date) AS first_date, max(race_date) AS last_date,
       count(*) AS races, lead(min(race_date)) OVER (PARTITION BY driver_id ORDER BY spell_no) AS next_date
FROM numbered GROUP BY driver_id, spell_no, constructor_id
"""

DRIVER_FORM = f"""
WITH {shared.RACE_DELTAS},
raced AS (
    SELECT driver_id, race_id, race_date, sum(delta_ms) AS ms, sum(laps) AS laps
    FROM deltas JOIN races USING (race_id) GROUP BY ALL
)
SELECT driver_id, race_id, (row_number() OVER career)::INT AS race_no, ms / laps AS race_delta_per_lap,
       sum(ms) OVER form / sum(laps) OVER form AS form_delta_per_lap,
       sum(ms) OVER career / sum(laps) OVER career AS career_delta_per_lap
FROM raced
WINDOW career AS (PARTITION BY driver_id ORDER BY race_date, race_id),
       form AS (PARTITION BY driver_id ORDER BY race_date, race_id ROWS 4 PRECEDING)
"""

DRIVER_DELTA_BREAKDOWN = f"""
WITH {shared.RACE_DELTAS},
sliced AS (
    SELECT driver_id, race_id, delta_ms, laps,
           unnest(['career', 'constructor', 'season', 'country']) AS slice_kind,
           unnest(['all', constructor_id::VARCHAR, season::VARCHAR, country]) AS value
    FROM deltas LEFT JOIN races USING (race_id) LEFT JOIN circuits USING (circuit_id)
)
SELECT driver_id, slice_kind, coalesce(value, 'unknown') AS slice_value, count(DISTINCT race_id) AS races,
       sum(laps)::BIGINT AS laps, sum(delta_ms) / sum(laps) AS delta_per_lap
FROM sliced GROUP BY ALL
"""

PACE_VERSUS_POINTS = f"""
WITH {shared.RACE_DELTAS}, {shared.TIMED_LAPS},
scored AS (
    SELECT series_id, season, driver_id, round(sum(coalesce(points, 0)), 9) AS points
    FROM (SELECT DISTINCT * FROM results UNION ALL SELECT DISTINCT * FROM sprint_results) JOIN races USING (race_id)
    WHERE series_id IS NOT NULL GROUP BY ALL
),
paces AS (
    SELECT series_id, season, driver_id, sum(delta_ms) / sum(laps) AS delta_per_lap
    FROM deltas JOIN races USING (race_id) GROUP BY ALL
),
teams AS (
    SELECT race_id, constructor_id, min(milliseconds) / min(min(milliseconds)) OVER (PARTITION BY race_id) AS ratio
    FROM entries JOIN timed USING (race_id, driver_id) GROUP BY race_id, constructor_id
),
cars AS (
    SELECT series_id, season, driver_id, avg(ratio) AS car_ratio
    FROM entries JOIN teams USING (race_id, constructor_id) JOIN races USING (race_id) GROUP BY ALL
)
SELECT series_id, season, driver_id, points,
       (rank() OVER (PARTITION BY series_id, season ORDER BY points DESC))::INT AS standing, delta_per_lap, car_ratio
FROM scored LEFT JOIN paces USING (series_id, season, driver_id) LEFT JOIN cars USING (series_id, season, driver_id)
"""
