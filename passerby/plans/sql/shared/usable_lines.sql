fields AS (
    SELECT line_id, received_at, line,
           string_split(line, chr(9))[1] AS sensor_mac,
           substr(string_split(line, chr(9))[2], 1, 10) AS visit_date,
           substr(string_split(line, chr(9))[2], 12, 8) AS visit_time,
           string_split(line, chr(9))[3] AS device_mac,
           string_split(line, chr(9))[4] AS signal
    FROM feed_lines
),
parsed_lines AS (
    SELECT *, substr(visit_time, 1, 2) AS visit_hour,
           CASE WHEN regexp_full_match(visit_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND visit_date >= '0001'
                 AND regexp_full_match(visit_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
                THEN TRY_CAST(visit_date || ' ' || visit_time AS TIMESTAMP)
           END AS seen_at
    FROM fields
),
usable_lines AS (
    FROM parsed_lines WHERE sensor_mac <> '' AND device_mac <> '' AND seen_at IS NOT NULL
)
