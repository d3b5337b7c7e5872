"""DuckDB reference queries for the jobs in `rankings` that do not depend on a random number generator."""

from samecar.plans import inputs_sql as shared

REPLAY_SEEDED_TRIALS = f"""
WITH RECURSIVE {shared.COHORT_MATRIX},
starts AS (
    SELECT cohort_id, trial, list(driver_id ORDER BY md5('42:' || trial || ':' || driver_id), driver_id) AS start
    FROM (SELECT *, unnest(range(200))::INT AS trial FROM members) GROUP BY ALL
),
schedules AS (
    SELECT cohort_id, repeat(flatten([range(1, n) FOR n IN range(count(*), 1, -1)]), 3) AS places
    FROM members GROUP BY cohort_id
),
steps AS MATERIALIZED (
    SELECT cohort_id, unnest(places) AS place, generate_subscripts(places, 1) - 1 AS step FROM schedules
),
sorting AS (
    SELECT cohort_id, trial, 0 AS step, start AS ids FROM starts
    UNION ALL
    SELECT s.cohort_id, trial, s.step + 1,
           if(round(delta, 6) > 0, ids[1:place - 1] || [to_id, from_id] || ids[place + 2:], ids)
    FROM (SELECT *, ids[place] AS from_id, ids[place + 1] AS to_id FROM sorting JOIN steps USING (cohort_id, step)) s
    JOIN matrix USING (cohort_id, from_id, to_id)
),
finishes AS (SELECT cohort_id, trial, arg_max(ids, step) AS finish FROM sorting GROUP BY ALL)
SELECT cohort_id, trial, driver_id, (list_position(start, driver_id) - 1)::INT AS start_position,
       (list_position(finish, driver_id) - 1)::INT AS final_position,
       avg(final_position) OVER (PARTITION BY cohort_id, driver_id) AS mean_position
FROM starts JOIN finishes USING (cohort_id, trial) JOIN members USING (cohort_id)
"""

PAIRWISE_WIN_RANKING = f"""
WITH RECURSIVE {shared.COHORT_MATRIX},
records AS (
    SELECT m.cohort_id, driver_id, (count(*) FILTER (round(delta, 6) < 0))::INT AS wins,
           (count(*) FILTER (round(delta, 6) > 0))::INT AS losses, avg(delta) AS mean_delta
    FROM members m LEFT JOIN matrix x ON x.cohort_id = m.cohort_id AND from_id = driver_id GROUP BY ALL
)
SELECT *, (row_number() OVER (PARTITION BY cohort_id ORDER BY wins DESC, round(mean_delta, 6), driver_id) - 1)::INT
              AS place
FROM records
"""

# Take the transitive closure of "is not clearly ahead of". Members a driver cannot reach belong to later tiers.
RANKING_TIERS = f"""
WITH RECURSIVE {shared.COHORT_MATRIX},
not_ahead AS (
    SELECT a.cohort_id, a.from_id, a.to_id
    FROM matrix a JOIN matrix b ON b.cohort_id = a.cohort_id AND b.from_id = a.to_id AND b.to_id = a.from_id
    WHERE NOT (round(a.delta, 6) < 0 AND round(b.delta, 6) > 0)
),
closure(cohort_id, driver_id, from_id) AS (
    SELECT cohort_id, driver_id, driver_id FROM members
    UNION
    SELECT cohort_id, driver_id, to_id FROM closure JOIN not_ahead USING (cohort_id, from_id)
)
SELECT cohort_id, driver_id, (dense_rank() OVER (PARTITION BY cohort_id ORDER BY count(*)))::INT AS tier,
       (count(*) OVER (PARTITION BY cohort_id, count(*)))::INT AS tier_size
FROM closure GROUP BY cohort_id, driver_id
"""
