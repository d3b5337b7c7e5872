"""DuckDB SQL equivalent of `ageing`."""

from samecar.plans import inputs_sql as shared

AGE_CURVE = f"""
WITH {shared.RACE_DELTAS},
aged AS (
    SELECT laps, delta_ms / laps AS y, (race_date - a.dob) / 365.25 - 30 AS x, (race_date - b.dob) / 365.25 - 30 AS z,
           x - z AS u, x * x - z * z AS v
    FROM deltas d JOIN races USING (race_id)
    JOIN drivers a ON a.driver_id = d.driver_id JOIN drivers b ON b.driver_id = d.rival_id
    WHERE d.driver_id < d.rival_id AND a.dob IS NOT NULL AND b.dob IS NOT NULL
),
sums AS (
    SELECT count(*) AS comparisons, sum(laps * u * u) AS uu, sum(laps * u * v) AS uv, sum(laps * v * v) AS vv,
           sum(laps * u * y) AS uy, sum(laps * v * y) AS vy
    FROM aged
)
SELECT age, ((uy * vv - vy * uv) * (age - 30) + (vy * uu - uy * uv) * (age - 30) ** 2) / (uu * vv - uv * uv) AS gap_ms,
       comparisons
FROM (SELECT *, unnest(range(18, 46))::INT AS age FROM sums) WHERE uu * vv - uv * uv > 1e-12 * uu * vv
"""
