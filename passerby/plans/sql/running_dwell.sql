WITH $usable_lines
SELECT line_id, sensor_mac, device_mac, visit_date, row_number() OVER arrivals AS sightings_so_far,
       first(visit_time) OVER arrivals AS first_time, visit_time AS last_time,
       date_sub('minute', first(seen_at) OVER arrivals, seen_at) AS dwell_minutes
FROM usable_lines
WINDOW arrivals AS (PARTITION BY sensor_mac, device_mac, visit_date ORDER BY received_at, line_id)
