WITH $usable_lines,
computed AS (
    SELECT sensor_mac, visit_date, count(*) AS total_sightings, count(DISTINCT device_mac) AS unique_devices
    FROM usable_lines GROUP BY ALL
)
SELECT sensor_mac, visit_date,
       greatest(c.total_sightings, s.total_sightings) AS total_sightings,
       greatest(c.unique_devices, s.unique_devices) AS unique_devices
FROM computed c FULL JOIN stored_day_visits s USING (sensor_mac, visit_date)
