"""DuckDB reference query for `publishing.publish_trusted_laps`."""

from samecar.plans.audits_sql import CLOCK_TEXT_AUDIT, RESULT_TIME_AUDIT

PUBLISH_TRUSTED_LAPS = f"""
WITH rulings AS (
    SELECT DISTINCT ON (race_id, driver_id, lap) race_id, driver_id, lap, voided, milliseconds AS ruled_ms
    FROM lap_corrections ORDER BY issued_at DESC NULLS LAST, correction_id DESC
),
texts AS (SELECT race_id, driver_id, lap, text_ms FROM ({CLOCK_TEXT_AUDIT}) WHERE problem = 'restorable'),
totals AS (
    SELECT race_id, driver_id, restorable_lap AS lap, first(unexplained_ms ORDER BY result_id) AS total_ms
    FROM ({RESULT_TIME_AUDIT}) WHERE problem = 'restorable' GROUP BY ALL
),
judged AS (
    SELECT race_id, driver_id, lap,
           CASE WHEN voided THEN ('voided', NULL)
                WHEN lap < 1 OR entered IS NULL OR lap > declared THEN ('unexpected', NULL)
                WHEN ruled_ms > 0 THEN ('corrected', ruled_ms)
                WHEN milliseconds > 0 THEN ('timed', milliseconds)
                WHEN text_ms IS NOT NULL THEN ('from_text', text_ms)
                WHEN total_ms IS NOT NULL THEN ('from_total', total_ms)
                ELSE ('lost', NULL) END AS outcome
    FROM (SELECT DISTINCT race_id, driver_id, lap, milliseconds FROM lap_times)
    FULL JOIN rulings USING (race_id, driver_id, lap)
    FULL JOIN totals USING (race_id, driver_id, lap)
    LEFT JOIN texts USING (race_id, driver_id, lap)
    LEFT JOIN (SELECT race_id, driver_id, count(*) AS entered, max(laps) AS declared FROM results GROUP BY ALL)
        USING (race_id, driver_id)
)
SELECT race_id, driver_id, lap, outcome[1] AS verdict, outcome[2]::BIGINT AS milliseconds FROM judged
"""
