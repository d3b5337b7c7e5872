"""DuckDB SQL equivalents of the jobs in `gaps`."""

from samecar.plans import inputs_sql as shared

TEAMMATE_PAIRS = """
SELECT DISTINCT race_id, constructor_id, a.driver_id, b.driver_id AS rival_id
FROM results a JOIN results b USING (race_id, constructor_id) WHERE a.driver_id != b.driver_id
"""

COMPARABLE_LAPS = f"WITH {shared.COMPARABLE_TIMES} SELECT * FROM entries"

COMPARABLE_TIMES = f"WITH {shared.COMPARABLE_TIMES} SELECT * FROM times"

RACE_DELTAS = f"WITH {shared.RACE_DELTAS} SELECT * FROM deltas"

BUILD_TEAMMATE_DELTAS = f"WITH {shared.EDGES} SELECT * FROM edges"

SEASON_DELTAS = f"""
WITH {shared.RACE_DELTAS},
seasons AS (
    SELECT season, driver_id, rival_id, count(DISTINCT race_id) AS races, sum(laps)::BIGINT AS laps,
           sum(delta_ms) / sum(laps) AS delta_per_lap
    FROM deltas JOIN races USING (race_id) GROUP BY ALL
)
SELECT now.*, earlier.season AS previous_season, earlier.delta_per_lap AS previous_delta_per_lap
FROM seasons now ASOF LEFT JOIN seasons earlier
  ON now.driver_id = earlier.driver_id AND now.rival_id = earlier.rival_id AND now.season > earlier.season
"""

MATCHED_LAP_GAPS = f"""
WITH {shared.RACE_PAIRS}, {shared.TIMED_LAPS}
SELECT p.*, a.lap, a.milliseconds - b.milliseconds AS lap_gap_ms,
       (sum(lap_gap_ms) OVER (PARTITION BY p.race_id, p.driver_id, rival_id ORDER BY a.lap))::BIGINT AS running_gap_ms
FROM race_pairs p
JOIN timed a ON a.race_id = p.race_id AND a.driver_id = p.driver_id
JOIN timed b ON b.race_id = p.race_id AND b.driver_id = p.rival_id AND b.lap = a.lap
WHERE p.driver_id < p.rival_id
"""

CLEAN_PACE_DELTAS = f"""
WITH {shared.RACE_PAIRS}, {shared.TIMED_LAPS},
clean AS (
    SELECT * FROM timed WHERE lap >= 2
    QUALIFY 100 * milliseconds <= 107 * min(milliseconds) OVER (PARTITION BY race_id, driver_id)
)
SELECT p.driver_id, p.rival_id, count(*) AS laps, avg(a.milliseconds - b.milliseconds) AS mean_gap_ms,
       median(a.milliseconds - b.milliseconds) AS median_gap_ms
FROM race_pairs p
JOIN clean a ON a.race_id = p.race_id AND a.driver_id = p.driver_id
JOIN clean b ON b.race_id = p.race_id AND b.driver_id = p.rival_id AND b.lap = a.lap
GROUP BY ALL
"""

SAME_STRATEGY_DELTAS = f"""
WITH {shared.RACE_DELTAS}, {shared.PIT_STOPS},
judged AS (
    SELECT *, (SELECT count(*) FROM stops WHERE race_id = d.race_id AND driver_id = d.driver_id AND lap <= d.laps)
            = (SELECT count(*) FROM stops WHERE race_id = d.race_id AND driver_id = d.rival_id AND lap <= d.laps)
           AS alike
    FROM deltas d
)
SELECT driver_id, rival_id, sum(laps)::BIGINT AS laps, sum(delta_ms) / sum(laps) AS delta_per_lap,
       coalesce(sum(laps) FILTER (alike), 0)::BIGINT AS like_for_like_laps,
       sum(delta_ms) FILTER (alike) / sum(laps) FILTER (alike) AS like_for_like_delta_per_lap
FROM judged GROUP BY ALL
"""

RECENCY_WEIGHTED_DELTAS = f"""
WITH {shared.RACE_DELTAS},
weighted AS (
    SELECT *, pow(0.5, ((SELECT max(race_date) FROM races) - race_date) / 730) AS weight
    FROM deltas JOIN races USING (race_id)
)
SELECT driver_id, rival_id, sum(weight * laps) AS effective_laps,
       sum(weight * delta_ms) / nullif(sum(weight * laps), 0) AS delta_per_lap, max(race_date) AS last_date
FROM weighted GROUP BY ALL
"""

_FIRST_ENTRY = "QUALIFY row_number() OVER (PARTITION BY race_id, constructor_id, driver_id ORDER BY result_id) = 1"

SPRINT_INCLUSIVE_DELTAS = f"""
WITH {shared.RACE_DELTAS},
starts AS (SELECT * FROM sprint_results {_FIRST_ENTRY}),
sprints AS (
    SELECT a.driver_id, b.driver_id AS rival_id, sum(a.laps) AS laps, sum(a.milliseconds - b.milliseconds) AS ms
    FROM starts a JOIN starts b USING (race_id, constructor_id, laps)
    WHERE a.driver_id != b.driver_id AND a.laps > 0 AND a.milliseconds - b.milliseconds IS NOT NULL
    GROUP BY ALL
),
mains AS (SELECT driver_id, rival_id, sum(laps) AS laps, sum(delta_ms) AS ms FROM deltas GROUP BY ALL)
SELECT driver_id, rival_id, coalesce(m.laps, 0)::BIGINT AS race_laps, coalesce(s.laps, 0)::BIGINT AS sprint_laps,
       s.ms / s.laps AS sprint_delta_per_lap,
       (coalesce(m.ms, 0) + coalesce(s.ms, 0)) / (race_laps + sprint_laps) AS delta_per_lap
FROM mains m FULL JOIN sprints s USING (driver_id, rival_id)
"""

HEAD_TO_HEAD = f"""
WITH starts AS (SELECT * FROM results {_FIRST_ENTRY})
SELECT a.driver_id, b.driver_id AS rival_id, count(*) AS meetings,
       count(*) FILTER (a.position_order < b.position_order) AS finished_ahead,
       count(*) FILTER (a.grid > 0 AND b.grid > 0 AND a.grid < b.grid) AS started_ahead,
       sum(coalesce(a.points, 0)) AS points, sum(coalesce(b.points, 0)) AS rival_points
FROM starts a JOIN starts b USING (race_id, constructor_id) WHERE a.driver_id != b.driver_id
GROUP BY ALL
"""

EDGE_STANDARD_ERRORS = f"""
WITH {shared.EDGES}
SELECT driver_id, rival_id, count(*) AS comparisons, delta_per_lap,
       sqrt(sum((delta_ms - delta_per_lap * d.laps) ** 2) * count(*) / nullif(count(*) - 1, 0)) / sum(d.laps)
           AS standard_error,
       first(race_id ORDER BY abs(delta_ms) DESC, race_id) AS extreme_race_id
FROM deltas d JOIN edges USING (driver_id, rival_id)
GROUP BY driver_id, rival_id, delta_per_lap
"""
