"""DuckDB reference queries for the jobs in `incidents`."""

from samecar.plans import inputs_sql as shared

NEUTRALISED_PERIODS = f"""
WITH {shared.TIMED_LAPS},
usual AS (SELECT race_id, median(milliseconds) AS race_median FROM timed GROUP BY ALL),
slow AS (
    SELECT race_id, lap, count(*) AS timed_laps, median(milliseconds) / race_median AS ratio,
           lap - row_number() OVER (PARTITION BY race_id ORDER BY lap) AS stretch
    FROM timed JOIN usual USING (race_id)
    GROUP BY race_id, lap, race_median HAVING median(milliseconds) > 1.25 * race_median
)
SELECT race_id, min(lap) AS first_lap, max(lap) AS last_lap, sum(timed_laps)::BIGINT AS timed_laps,
       max(ratio) AS peak_ratio
FROM slow GROUP BY race_id, stretch
"""

PIT_STOP_LAPS = f"WITH {shared.PIT_STOPS} SELECT * FROM stops"

PIT_STOP_AUDIT = f"""
WITH {shared.PIT_STOPS},
named AS (
    SELECT race_id, driver_id, lap, milliseconds AS pit_ms, lost_ms,
           CASE WHEN lost_ms IS NULL THEN 'unseen' WHEN p.lap IS NULL THEN 'unlogged' ELSE 'confirmed' END AS found
    FROM (SELECT DISTINCT * FROM pit_stops) p FULL JOIN stops USING (race_id, driver_id, lap)
),
late AS (
    SELECT race_id, driver_id, unnest([a.lap, b.lap]) AS lap, 'booked_late' AS late
    FROM named a JOIN named b USING (race_id, driver_id)
    WHERE a.found = 'unlogged' AND b.found = 'unseen' AND b.lap = a.lap + 1
)
SELECT race_id, driver_id, lap, coalesce(late, found) AS verdict, pit_ms, lost_ms
FROM named LEFT JOIN late USING (race_id, driver_id, lap)
"""

TRAFFIC_SPELLS = f"""
WITH {shared.TIMED_LAPS}, {shared.RACE_PAIRS},
elapsed AS (
    SELECT *, sum(milliseconds) OVER run AS ms FROM timed
    WINDOW run AS (PARTITION BY race_id, driver_id ORDER BY lap) QUALIFY row_number() OVER run = lap
),
close AS (
    SELECT *, lag(driver_id) OVER field AS ahead_id, ms - lag(ms) OVER field AS gap FROM elapsed
    WINDOW field AS (PARTITION BY race_id, lap ORDER BY ms, driver_id) QUALIFY gap <= 1000
),
spells AS (SELECT *, lap - rank() OVER (PARTITION BY race_id, driver_id, ahead_id ORDER BY lap) AS spell FROM close)
SELECT s.race_id, s.driver_id, min(lap) AS first_lap, max(lap) AS last_lap, ahead_id, avg(gap) AS mean_gap_ms,
       count(rival_id) > 0 AS teammates
FROM spells s LEFT JOIN race_pairs p ON p.race_id = s.race_id AND p.driver_id = s.driver_id AND rival_id = ahead_id
GROUP BY s.race_id, s.driver_id, ahead_id, spell HAVING count(*) >= 3
"""
