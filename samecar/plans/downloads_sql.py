"""DuckDB SQL equivalent of `downloads.load_lap_sheets`."""

CSV_FIELDS = r"""
split AS (
    SELECT line_id, file_path, line_text, string_split(header_line, ',') AS header,
           [nullif(nullif(if(f LIKE '"%"', replace(f[2:-2], '""', '"'), f), ''), '\N')
            FOR f IN regexp_extract_all(line_text || ',', '((?:"[^"]*"|[^",])*),', 1)] AS fields
    FROM csv_lines JOIN csv_files USING (file_path) WHERE line_text != ''
)"""

LOAD_LAP_SHEETS = f"""
WITH {CSV_FIELDS},
picked AS (
    SELECT *, [fields[list_position(header, c)] FOR c IN ['raceId', 'driverId', 'lap', 'milliseconds']] AS required
    FROM split WHERE starts_with(file_path, 'dump/sheets/')
),
checked AS (
    SELECT line_id,
           CASE WHEN len(regexp_extract_all(line_text, '"')) % 2 = 1 OR len(fields) != len(header) THEN 'bad_shape'
                WHEN list_count(required) < 4 THEN 'missing_value'
                WHEN NOT list_bool_and([regexp_full_match(v, '[0-9]{{1,18}}') AND trim(v, '0') != '' FOR v IN required])
                    THEN 'bad_number' END AS fault,
           if(fault IS NULL, required::BIGINT[], NULL) AS numbers,
           if(fault IS NULL, fields[list_position(header, 'remark')], NULL) AS remark
    FROM picked
)
SELECT line_id,
       coalesce(fault, if(line_id = min(line_id) OVER (PARTITION BY numbers[1:3]), 'accepted', 'repeat')) AS verdict,
       numbers[1] AS race_id, numbers[2] AS driver_id, numbers[3] AS lap, numbers[4] AS milliseconds, remark
FROM checked
"""
