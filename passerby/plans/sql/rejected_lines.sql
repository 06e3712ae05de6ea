WITH $usable_lines
SELECT line_id, received_at, line,
       CASE WHEN coalesce(line, '') = '' THEN 'empty'
            WHEN len(string_split(line, chr(9))) < 3 THEN 'few_fields'
            WHEN sensor_mac = '' THEN 'no_sensor'
            WHEN device_mac = '' THEN 'no_device'
            ELSE 'bad_time'
       END AS reason
FROM parsed_lines ANTI JOIN usable_lines USING (line_id)
