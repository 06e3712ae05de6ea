WITH $heard
SELECT sensor_mac, visit_date, strftime(seen_at, '%H') AS visit_hour,
       count(*) AS total_sightings, count(DISTINCT device_mac) AS unique_devices
FROM heard GROUP BY ALL
