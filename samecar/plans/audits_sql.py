"""DuckDB reference queries for the `audits` jobs."""

from samecar.plans import inputs_sql as shared

LAP_COVERAGE_AUDIT = f"""
WITH {shared.TIMED_LAPS},
declared AS (SELECT race_id, driver_id, max(laps) AS declared_laps FROM results GROUP BY ALL),
missing AS (
    SELECT race_id, driver_id, count(*) AS laps, min(lap)::INT AS first_missing_lap
    FROM (SELECT race_id, driver_id, unnest(generate_series(1, declared_laps)) AS lap FROM declared)
    ANTI JOIN timed USING (race_id, driver_id, lap) GROUP BY ALL
),
present AS (
    SELECT race_id, driver_id, count(DISTINCT lap) FILTER (lap < 1 OR lap > coalesce(declared_laps, 0)) AS surplus,
           count(*) - count(DISTINCT lap) AS repeated
    FROM lap_times LEFT JOIN declared USING (race_id, driver_id) GROUP BY ALL
)
SELECT race_id, driver_id, declared_laps, coalesce(missing.laps, 0) AS missing_laps,
       coalesce(surplus, 0) AS surplus_laps, coalesce(repeated, 0) AS repeated_rows, first_missing_lap
FROM declared FULL JOIN present USING (race_id, driver_id) LEFT JOIN missing USING (race_id, driver_id)
WHERE missing_laps + surplus_laps + repeated_rows > 0
"""

ENTRY_CONFLICT_AUDIT = """
SELECT race_id, driver_id,
       CASE WHEN count(DISTINCT constructor_id) > 1 THEN 'several_teams'
            WHEN count(DISTINCT result_id) > 1 THEN 'entered_again'
            WHEN bool_or(constructor_id IS NULL OR laps IS NULL) THEN 'incomplete' ELSE 'copied' END AS problem,
       count(*) AS row_count, count(DISTINCT result_id) AS entry_count, count(DISTINCT constructor_id) AS team_count,
       min(laps) AS lowest_laps, max(laps) AS highest_laps
FROM results GROUP BY race_id, driver_id HAVING count(*) > 1 OR bool_or(constructor_id IS NULL OR laps IS NULL)
"""

ORPHAN_KEY_AUDIT = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{key}' AS column_name, count(*) AS row_count,
           count(*) - count(t.{key}) AS null_rows, count(t.{key}) FILTER (o.{key} IS NULL) AS orphan_rows,
           count(DISTINCT t.{key}) FILTER (o.{key} IS NULL) AS orphan_ids
    FROM {table} t LEFT JOIN {parent_table} o ON o.{key} = t.{key}
    """
    for key, parent_table, child_tables in (
        ("race_id", "races", ["lap_times", "results", "sprint_results"]),
        ("driver_id", "drivers", ["lap_times", "results", "sprint_results"]),
        ("status_id", "statuses", ["results", "sprint_results"]),
        ("circuit_id", "circuits", ["races"]),
    )
    for table in child_tables
)

CLOCK_TEXT_AUDIT = """
WITH split AS (
    SELECT DISTINCT race_id, driver_id, lap, milliseconds,
           CASE WHEN regexp_full_match(trim(time_text, ' '), '[0-9]{1,2}:([0-5][0-9]:)?[0-5][0-9][.][0-9]{3}')
                THEN regexp_split_to_array(trim(time_text, ' '), '[:.]')::BIGINT[] END AS parts
    FROM lap_times WHERE time_text IS NOT NULL
),
parsed AS (
    SELECT *, parts[-1] + 1000 * parts[-2] + 60000 * parts[-3] + 3600000 * coalesce(parts[-4], 0) AS text_ms FROM split
)
SELECT race_id, driver_id, lap,
       CASE WHEN text_ms IS NULL THEN 'unreadable'
            WHEN (milliseconds IS NULL OR milliseconds <= 0) AND text_ms > 0 THEN 'restorable'
            WHEN milliseconds IS DISTINCT FROM text_ms THEN 'mismatch' END AS problem,
       milliseconds, text_ms
FROM parsed WHERE problem IS NOT NULL
"""

DUPLICATE_DRIVER_RECORDS = """
SELECT driver_id, min(driver_id) OVER person AS person_id, count(*) OVER person AS records,
       (SELECT count(DISTINCT race_id) FROM results WHERE driver_id = d.driver_id) AS races
FROM drivers d WHERE dob IS NOT NULL AND forename IS NOT NULL AND surname IS NOT NULL
WINDOW person AS (
    PARTITION BY dob, strip_accents(lower(trim(forename, ' '))), strip_accents(lower(trim(surname, ' ')))
)
QUALIFY records > 1
"""

LAPS_LOST_BY_STATUS = """
WITH counted AS (SELECT * FROM results WHERE constructor_id IS NOT NULL AND laps IS NOT NULL),
limits AS (
    SELECT race_id, constructor_id, laps AS cap, status_id FROM counted
    QUALIFY row_number() OVER (PARTITION BY race_id, constructor_id ORDER BY laps, result_id) = 1
),
cars AS (SELECT race_id, constructor_id, driver_id, max(laps) AS laps FROM counted GROUP BY ALL),
teams AS (
    SELECT race_id, constructor_id, cap, status_id, sum(laps - cap) AS lost
    FROM cars JOIN limits USING (race_id, constructor_id) GROUP BY ALL HAVING count(*) > 1 AND lost > 0
)
SELECT coalesce(s.status_text, 'unknown') AS status_text, count(*) AS teams, sum(lost)::BIGINT AS laps_lost,
       count(*) FILTER (cap <= 0) AS wiped_out
FROM teams LEFT JOIN statuses s USING (status_id) GROUP BY ALL
"""

RESULT_TIME_AUDIT = f"""
WITH {shared.TIMED_LAPS},
checked AS (
    SELECT result_id, race_id, driver_id, laps, list(lap) AS numbers, laps - count(*) AS missing_laps,
           (r.milliseconds - sum(t.milliseconds))::BIGINT AS unexplained_ms
    FROM (SELECT DISTINCT * FROM results WHERE milliseconds IS NOT NULL) r JOIN timed t USING (race_id, driver_id)
    WHERE lap <= laps GROUP BY result_id, race_id, driver_id, laps, r.milliseconds
)
SELECT result_id, race_id, driver_id,
       CASE WHEN missing_laps = 1 AND unexplained_ms > 0 THEN 'restorable'
            WHEN missing_laps > 1 AND unexplained_ms > 0 THEN 'incomplete' ELSE 'mismatch' END AS problem,
       missing_laps, unexplained_ms,
       if(problem = 'restorable', list_min([n FOR n IN range(1, laps + 1) IF NOT list_contains(numbers, n)]), NULL)::INT
           AS restorable_lap
FROM checked WHERE missing_laps > 0 OR unexplained_ms != 0
"""

FEED_DELAY_PROFILE = """
WITH delays AS (
    SELECT season, greatest(logged_at::DATE - race_date, 0)::INT AS days_late
    FROM lap_times JOIN races USING (race_id) WHERE logged_at IS NOT NULL
)
SELECT DISTINCT season, days_late, count(*) OVER (PARTITION BY season, days_late) AS lap_rows,
       cume_dist() OVER (PARTITION BY season ORDER BY days_late) AS share_logged
FROM delays
"""
