"""DuckDB SQL equivalents of the jobs in `comparisons`."""

from samecar.plans import inputs_sql as shared
from samecar.plans.gaps_sql import EDGE_STANDARD_ERRORS

_REQUESTED_CHAINS = f"""
WITH RECURSIVE {shared.EDGES}, {shared.REQUESTS}, {shared.SINGLE_GRAPH},
searches AS (SELECT DISTINCT 0 AS graph, from_id, to_id, depth FROM requests), {shared.CHAINS}"""

DIRECT_DELTAS = f"""
WITH {shared.EDGES}, {shared.REQUESTS}
SELECT request_id, from_id, to_id, laps, delta_per_lap
FROM requests LEFT JOIN edges ON driver_id = from_id AND rival_id = to_id
"""

COMPARE_NAMED_DRIVERS = f"""{_REQUESTED_CHAINS}
SELECT request_id, from_id, to_id,
       CASE WHEN from_id IS NULL OR to_id IS NULL THEN 'unknown_driver'
            WHEN from_id NOT IN (SELECT driver_id FROM edges) OR to_id NOT IN (SELECT driver_id FROM edges)
                THEN 'no_teammates'
            WHEN delta IS NULL THEN 'not_connected' ELSE 'compared' END AS outcome,
       delta
FROM requests LEFT JOIN compared USING (from_id, to_id, depth)
"""

TEAMMATE_PATHS = f"""{_REQUESTED_CHAINS}
SELECT request_id, array_to_string(path, ',') AS path_ids, len(path)::INT AS hops
FROM requests JOIN chains USING (from_id, to_id, depth)
"""

SCORE_PATHS = f"""{_REQUESTED_CHAINS}
SELECT request_id, array_to_string(path, ',') AS path_ids, gap AS path_delta, weight AS bottleneck_laps,
       weight / sum(weight) OVER (PARTITION BY request_id) AS weight_share
FROM requests JOIN chains USING (from_id, to_id, depth)
"""

COMPARISON_ERROR_BARS = f"""{_REQUESTED_CHAINS},
hops AS (
    SELECT request_id, delta, weight / pair_weight AS share, unnest([from_id] || path[:-2]) AS a, unnest(path) AS b
    FROM requests JOIN chains USING (from_id, to_id, depth) JOIN compared USING (from_id, to_id, depth)
    WHERE from_id != to_id
),
pairings AS (
    SELECT request_id, delta, least(a, b) AS driver_id, greatest(a, b) AS rival_id,
           sum(share * sign(b - a)) AS influence
    FROM hops GROUP BY ALL
)
SELECT request_id, delta, sqrt(sum((influence * coalesce(standard_error, abs(delta_per_lap))) ** 2)) AS standard_error,
       count(*) AS pairings, count(*) - count(e.standard_error) AS one_off_pairings
FROM pairings JOIN ({EDGE_STANDARD_ERRORS}) e USING (driver_id, rival_id)
GROUP BY request_id, delta
"""

COMPARISON_HISTORY = f"""
WITH RECURSIVE {shared.RACE_DELTAS}, {shared.REQUESTS},
graphs AS MATERIALIZED (
    SELECT s.season AS graph, driver_id, rival_id, sum(laps)::BIGINT AS laps,
           sum(delta_ms) / sum(laps) AS delta_per_lap
    FROM deltas JOIN races r USING (race_id) JOIN (SELECT DISTINCT season FROM races) s ON s.season >= r.season
    GROUP BY ALL
),
searches AS (SELECT DISTINCT graph, from_id, to_id, depth FROM requests JOIN graphs ON driver_id = to_id),
{shared.CHAINS}
SELECT request_id, graph AS season, delta, shortest_hops FROM requests JOIN compared USING (from_id, to_id, depth)
"""

NEW_PAIRING_BACKTEST = f"""
WITH RECURSIVE {shared.RACE_DELTAS},
graphs AS MATERIALIZED (
    SELECT (season = (SELECT max(season) FROM races))::INT AS graph, driver_id, rival_id,
           sum(laps)::BIGINT AS laps, sum(delta_ms) / sum(laps) AS delta_per_lap
    FROM deltas JOIN races USING (race_id) GROUP BY 1, 2, 3
),
pairings AS (
    SELECT * FROM (FROM graphs WHERE graph = 1) ANTI JOIN (FROM graphs WHERE graph = 0) USING (driver_id, rival_id)
),
searches AS (SELECT 0 AS graph, driver_id AS from_id, rival_id AS to_id, 1 AS depth FROM pairings), {shared.CHAINS}
SELECT driver_id, rival_id, laps, delta_per_lap AS actual_delta, delta AS predicted_delta,
       sign(round(delta, 6)) = sign(round(delta_per_lap, 6)) AS right_sign
FROM pairings LEFT JOIN compared ON from_id = driver_id AND to_id = rival_id
"""

BENCHMARK_GAPS = f"""
WITH RECURSIVE {shared.EDGES}, {shared.NETWORKS}, {shared.SINGLE_GRAPH},
searches AS (
    SELECT 0 AS graph, first(driver_id) OVER (PARTITION BY network_id ORDER BY count(*) DESC, driver_id) AS from_id,
           driver_id AS to_id, 1 AS depth
    FROM edges JOIN networks USING (driver_id) GROUP BY driver_id, network_id
),
{shared.CHAINS}
SELECT to_id AS driver_id, from_id AS benchmark_id, if(from_id = to_id, 0, shortest_hops) AS hops, delta FROM compared
"""
