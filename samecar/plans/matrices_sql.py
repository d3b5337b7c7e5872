"""DuckDB reference queries for the jobs in `matrices`."""

from samecar.plans import inputs_sql as shared

COHORT_MEMBERS = f"WITH RECURSIVE {shared.COHORT_MEMBERS} SELECT * FROM verdicts"

COHORT_COMPARISONS = f"WITH RECURSIVE {shared.COHORT_MATRIX} SELECT * FROM matrix"

COMPARISON_ASYMMETRY = f"""
WITH RECURSIVE {shared.COHORT_MATRIX}
SELECT a.cohort_id, a.from_id AS driver_id, a.to_id AS rival_id, a.delta AS forward_delta, b.delta AS reverse_delta,
       round(a.delta, 6) * round(b.delta, 6) > 0 AS contradictory, a.shortest_hops
FROM matrix a JOIN matrix b ON b.cohort_id = a.cohort_id AND b.from_id = a.to_id AND b.to_id = a.from_id
WHERE a.from_id < a.to_id AND abs(a.delta + b.delta) > 0.001
"""

COMPARISON_CYCLES = f"""
WITH RECURSIVE {shared.COHORT_MATRIX},
wins AS (SELECT * FROM matrix WHERE round(delta, 6) < 0)
SELECT a.cohort_id, a.from_id AS first_id, b.from_id AS second_id, c.from_id AS third_id,
       least(abs(a.delta), abs(b.delta), abs(c.delta)) AS weakest_margin
FROM wins a
JOIN wins b ON b.cohort_id = a.cohort_id AND b.from_id = a.to_id
JOIN wins c ON c.cohort_id = a.cohort_id AND c.from_id = b.to_id AND c.to_id = a.from_id
WHERE a.from_id < least(b.from_id, c.from_id)
"""

DEPTH_SENSITIVITY = f"""
WITH RECURSIVE {shared.COHORT_MEMBERS}, {shared.SINGLE_GRAPH},
searches AS (SELECT DISTINCT 0 AS graph, from_id, to_id, unnest([0, 1, 2]) AS depth FROM cohort_pairs), {shared.CHAINS}
SELECT cohort_id, from_id, to_id, max(delta) FILTER (depth = 0) AS delta_0, max(delta) FILTER (depth = 1) AS delta_1,
       max(delta) FILTER (depth = 2) AS delta_2, round(min(delta), 6) < 0 AND round(max(delta), 6) > 0 AS sign_flips
FROM cohort_pairs JOIN compared USING (from_id, to_id) GROUP BY ALL
"""

LINKING_DRIVERS = f"""
WITH RECURSIVE {shared.COHORT_MATRIX},
passed AS (
    SELECT cohort_id, from_id, to_id, weight / pair_weight AS share, unnest(path[1:len(path) - 1]) AS driver_id
    FROM cohort_pairs JOIN chains USING (from_id, to_id) JOIN compared USING (from_id, to_id)
)
SELECT cohort_id, driver_id, count(DISTINCT (from_id, to_id)) AS pair_count, sum(share) AS carried_share,
       verdict IS NOT NULL AS is_member
FROM passed LEFT JOIN verdicts USING (cohort_id, driver_id) GROUP BY ALL
"""
