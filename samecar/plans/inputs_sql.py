"""Common table expressions shared by the DuckDB reference queries.

The queries implement the job definitions directly and independently of the Spark code, so that tests can
compare the two. Each input table must be registered as a view with the same name.
"""

COMPARABLE_TIMES = """
entries AS (
    SELECT DISTINCT race_id, constructor_id, driver_id,
           (min(laps) OVER (PARTITION BY race_id, constructor_id))::BIGINT AS laps
    FROM results WHERE constructor_id IS NOT NULL
),
times AS (
    SELECT e.*, sum(l.milliseconds)::BIGINT AS comparable_ms
    FROM entries e
    LEFT JOIN lap_times l
      ON l.race_id = e.race_id AND l.driver_id = e.driver_id AND l.lap <= e.laps AND e.laps > 0
    GROUP BY ALL
)"""

RACE_DELTAS = f"""{COMPARABLE_TIMES},
deltas AS (
    SELECT race_id, constructor_id, a.driver_id, b.driver_id AS rival_id,
           a.comparable_ms - b.comparable_ms AS delta_ms, a.laps
    FROM times a JOIN times b USING (race_id, constructor_id)
    WHERE a.driver_id != b.driver_id AND a.comparable_ms - b.comparable_ms IS NOT NULL
)"""

EDGES = f"""{RACE_DELTAS},
edges AS MATERIALIZED (
    SELECT driver_id, rival_id, sum(laps)::BIGINT AS laps, sum(delta_ms) / sum(laps) AS delta_per_lap
    FROM deltas GROUP BY ALL
)"""

NETWORKS = """
reached(driver_id, network_id) AS (
    SELECT driver_id, driver_id FROM edges GROUP BY driver_id HAVING driver_id < min(rival_id)
    UNION
    SELECT rival_id, network_id FROM reached JOIN edges USING (driver_id)
),
networks AS (SELECT driver_id, min(network_id) AS network_id FROM reached GROUP BY ALL)"""

RACE_PAIRS = """
race_pairs AS (
    SELECT DISTINCT race_id, a.driver_id, b.driver_id AS rival_id
    FROM results a JOIN results b USING (race_id, constructor_id) WHERE a.driver_id != b.driver_id
)"""

TIMED_LAPS = """
timed AS (SELECT DISTINCT race_id, driver_id, lap, milliseconds FROM lap_times WHERE lap >= 1 AND milliseconds > 0)"""

PIT_STOPS = f"""{TIMED_LAPS},
flying AS (
    SELECT *, min(milliseconds) OVER (PARTITION BY race_id, driver_id) AS best, 100 * milliseconds > 107 * best AS slow
    FROM timed WHERE lap >= 2
),
stops AS (
    SELECT race_id, driver_id, lap, milliseconds - best AS lost_ms FROM flying
    QUALIFY slow AND avg(slow::INT) OVER (PARTITION BY race_id, lap) < 0.5
)"""

REQUESTS = """
requests AS (
    SELECT request_id,
           (SELECT min(driver_id) FROM drivers WHERE driver_ref = from_ref) AS from_id,
           (SELECT min(driver_id) FROM drivers WHERE driver_ref = to_ref) AS to_id,
           greatest(coalesce(additional_depth, 1), 0) AS depth
    FROM pair_requests
)"""

# Requires the CTEs `graphs` (edges with a `graph` column) and `searches` (graph, from_id, to_id, depth).
CHAINS = """
walk AS (
    SELECT s.*, from_id AS node, []::BIGINT[] AS path, 0::DOUBLE AS gap, NULL::BIGINT AS weight, false AS at_gate,
           [from_id, to_id] AS seen, if(e.laps IS NULL, NULL, 1)::BIGINT AS shortest
    FROM searches s LEFT JOIN graphs e ON e.graph = s.graph AND e.driver_id = from_id AND e.rival_id = to_id
    WHERE from_id IS NOT NULL AND to_id IS NOT NULL
    UNION ALL
    SELECT w.graph, from_id, to_id, depth, e.rival_id, list_append(path, e.rival_id), gap + e.delta_per_lap,
           least(weight, e.laps), gate.laps IS NOT NULL, seen || list(DISTINCT e.rival_id) OVER search,
           coalesce(shortest, min(if(gate.laps IS NULL, NULL, len(path) + 2)) OVER search)
    FROM walk w
    JOIN graphs e ON e.graph = w.graph AND e.driver_id = w.node
    LEFT JOIN graphs gate ON gate.graph = w.graph AND gate.driver_id = e.rival_id AND gate.rival_id = to_id
    WHERE NOT at_gate AND NOT list_contains(seen, e.rival_id) AND coalesce(len(path) + 2 <= shortest + depth, true)
    WINDOW search AS (PARTITION BY w.graph, from_id, to_id, depth)
),
chains AS MATERIALIZED (
    SELECT w.graph, from_id, to_id, depth, list_append(path, to_id) AS path,
           gap + e.delta_per_lap AS gap, least(weight, e.laps) AS weight
    FROM walk w JOIN graphs e ON e.graph = w.graph AND e.driver_id = w.node AND e.rival_id = to_id
),
compared AS MATERIALIZED (
    SELECT graph, from_id, to_id, depth, sum(gap * weight) / sum(weight) AS delta,
           min(len(path))::INT AS shortest_hops, sum(weight) AS pair_weight
    FROM chains GROUP BY ALL
)"""

SINGLE_GRAPH = "graphs AS MATERIALIZED (SELECT 0 AS graph, * FROM edges)"

COHORT_MEMBERS = f"""{EDGES}, {NETWORKS},
listed AS (SELECT DISTINCT cohort_id, driver_id, network_id FROM cohorts LEFT JOIN networks USING (driver_id)),
largest AS (
    SELECT cohort_id, network_id AS ranked_network FROM listed WHERE network_id IS NOT NULL
    GROUP BY cohort_id, network_id
    QUALIFY row_number() OVER (PARTITION BY cohort_id ORDER BY count(*) DESC, min(driver_id)) = 1
),
verdicts AS (
    SELECT cohort_id, driver_id,
           CASE WHEN network_id IS NULL THEN 'no_teammates'
                WHEN network_id = ranked_network THEN 'rankable' ELSE 'not_connected' END AS verdict
    FROM listed LEFT JOIN largest USING (cohort_id)
),
members AS MATERIALIZED (SELECT cohort_id, driver_id FROM verdicts WHERE verdict = 'rankable'),
cohort_pairs AS (
    SELECT cohort_id, a.driver_id AS from_id, b.driver_id AS to_id
    FROM members a JOIN members b USING (cohort_id) WHERE a.driver_id != b.driver_id
)"""

COHORT_MATRIX = f"""{COHORT_MEMBERS}, {SINGLE_GRAPH},
searches AS (SELECT DISTINCT 0 AS graph, from_id, to_id, 1 AS depth FROM cohort_pairs), {CHAINS},
matrix AS MATERIALIZED (
    SELECT cohort_id, from_id, to_id, delta, shortest_hops FROM cohort_pairs JOIN compared USING (from_id, to_id)
)"""
