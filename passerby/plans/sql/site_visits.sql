WITH $at_sites, $numbered_visits
SELECT site_id, device_mac, visit_no, min(seen_at) AS started_at, max(seen_at) AS ended_at,
       date_sub('minute', min(seen_at), max(seen_at)) AS stay_minutes, count(*) AS sightings,
       CAST(count(DISTINCT sensor_mac) AS INT) AS sensor_count,
       first(sensor_mac ORDER BY seen_at, sensor_mac) AS entry_sensor,
       last(sensor_mac ORDER BY seen_at, sensor_mac) AS exit_sensor
FROM numbered_visits GROUP BY ALL
