WITH $usable_lines,
timed AS (SELECT *, date_trunc('hour', seen_at) + INTERVAL 2 HOUR AS closes_at FROM usable_lines)
SELECT sensor_mac, visit_date, visit_hour,
       count(*) AS total_sightings, count(DISTINCT device_mac) AS unique_devices
FROM timed
WHERE received_at < closes_at AND closes_at <= (SELECT max(received_at) FROM feed_lines)
GROUP BY ALL
