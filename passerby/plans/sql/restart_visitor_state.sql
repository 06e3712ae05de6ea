WITH $usable_lines, $flagged_lines
SELECT sensor_mac, visit_date, device_mac, count(*) AS sightings,
       min(visit_time) AS first_time, max(visit_time) AS last_time, bool_or(registers) AS is_new
FROM flagged_lines GROUP BY ALL
