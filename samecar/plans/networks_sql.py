"""DuckDB reference queries for the jobs in `networks`, except community detection."""

from samecar.plans import inputs_sql as shared

TEAMMATE_GRAPH = f"""
WITH {shared.EDGES}
SELECT driver_id, driver_ref, count(rival_id) AS teammate_count, coalesce(sum(laps), 0)::BIGINT AS shared_laps,
       coalesce(string_agg(rival_id || ':' || laps, ',' ORDER BY rival_id), '') AS teammates
FROM drivers FULL JOIN edges USING (driver_id) GROUP BY ALL
"""

TEAMMATE_NETWORKS = f"""
WITH RECURSIVE {shared.EDGES}, {shared.NETWORKS},
raced AS (
    SELECT driver_id, coalesce(network_id, driver_id) AS network_id, count(rival_id) AS degree
    FROM (SELECT DISTINCT driver_id FROM results) LEFT JOIN networks USING (driver_id) LEFT JOIN edges USING (driver_id)
    GROUP BY ALL
)
SELECT driver_id, network_id, count(*) OVER network AS network_size,
       (sum(degree) OVER network // 2)::BIGINT AS network_pairs
FROM raced WINDOW network AS (PARTITION BY network_id)
"""

SHARED_TEAMMATE_CHECK = f"""
WITH {shared.EDGES},
checked AS (
    SELECT e.driver_id, e.rival_id, e.laps AS direct_laps, e.delta_per_lap AS direct_delta,
           count(*) AS shared_teammates, sum(least(a.laps, b.laps))::BIGINT AS indirect_laps,
           round(sum((a.delta_per_lap + b.delta_per_lap) * least(a.laps, b.laps)) / sum(least(a.laps, b.laps)), 6)
               AS indirect_delta
    FROM edges e
    JOIN edges a ON a.driver_id = e.driver_id
    JOIN edges b ON b.driver_id = a.rival_id AND b.rival_id = e.rival_id
    WHERE e.driver_id < e.rival_id GROUP BY ALL
)
SELECT *, direct_delta * indirect_delta < 0 AS disagrees FROM checked
"""

STRONGEST_CHAINS = f"""
WITH RECURSIVE {shared.EDGES}, {shared.REQUESTS},
walks(from_id, to_id, strength) AS (
    SELECT driver_id, rival_id, laps FROM edges WHERE driver_id IN (SELECT from_id FROM requests)
    UNION
    SELECT from_id, rival_id, least(strength, laps) FROM walks JOIN edges ON driver_id = to_id
)
SELECT request_id, from_id, to_id, max(strength) AS best_bottleneck_laps, laps AS direct_laps
FROM requests JOIN walks USING (from_id, to_id) LEFT JOIN edges ON driver_id = from_id AND rival_id = to_id
WHERE from_id != to_id GROUP BY ALL
"""

CRITICAL_LINKS = f"""
WITH RECURSIVE {shared.EDGES}, {shared.NETWORKS},
sides(driver_id, rival_id, laps, node) AS (
    SELECT driver_id, rival_id, laps, driver_id FROM edges WHERE driver_id < rival_id
    UNION
    SELECT s.driver_id, s.rival_id, s.laps, e.rival_id
    FROM sides s JOIN edges e ON e.driver_id = s.node WHERE (e.driver_id, e.rival_id) != (s.driver_id, s.rival_id)
),
sizes AS (SELECT driver_id, count(*) OVER (PARTITION BY network_id) AS network_size FROM networks)
SELECT driver_id, rival_id, laps, count(*) AS driver_side, network_size - count(*) AS rival_side
FROM sides JOIN sizes USING (driver_id)
GROUP BY driver_id, rival_id, laps, network_size HAVING NOT bool_or(node = rival_id)
"""
