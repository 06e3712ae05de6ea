WITH quarantined AS (
    WITH $usable_lines
    SELECT * FROM feed_lines ANTI JOIN usable_lines USING (line_id)
),
separated AS (
    SELECT line_id, received_at, string_split(
        CASE WHEN contains(line, chr(9)) THEN line
             WHEN contains(line, ',') THEN replace(line, ',', chr(9))
             ELSE regexp_replace(regexp_replace(regexp_replace(line, ' ', chr(9)),
                  '^([^ ]* [^ ]*) ', '\1' || chr(9)), '^([^ ]* [^ ]*) ', '\1' || chr(9))
        END, chr(9)) AS parts
    FROM quarantined
),
repaired AS (
    SELECT line_id, received_at, translate(trim(parts[2], ' '), '０１２３４５６７８９/', '0123456789-') AS stamp,
           parts[1] || chr(9) ||
           CASE WHEN regexp_full_match(stamp, '[0-9]{10}')
                THEN strftime(make_timestamp(CAST(stamp AS BIGINT) * 1000000), '%Y-%m-%d %H:%M:%S') ELSE stamp
           END || chr(9) || parts[3] AS line
    FROM separated
)
SELECT * FROM (
    WITH feed_lines AS (FROM repaired), $usable_lines
    SELECT line_id, r.received_at, u.line IS NOT NULL AS recovered, sensor_mac, device_mac, seen_at
    FROM repaired r LEFT JOIN usable_lines u USING (line_id)
)
