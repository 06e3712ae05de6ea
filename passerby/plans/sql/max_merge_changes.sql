WITH $heard,
computed AS (
    SELECT sensor_mac, visit_date, strftime(seen_at, '%H') AS visit_hour,
           count(*) AS total, count(DISTINCT device_mac) AS devices
    FROM heard GROUP BY ALL
)
SELECT sensor_mac, visit_date, visit_hour,
       s.total_sightings AS previous_total, s.unique_devices AS previous_unique,
       greatest(total, s.total_sightings) AS total_sightings,
       greatest(devices, s.unique_devices) AS unique_devices,
       CASE WHEN previous_total IS NULL THEN 'inserted'
            WHEN total IS NULL THEN 'untouched'
            WHEN total > previous_total OR devices > previous_unique THEN 'raised'
            ELSE 'kept'
       END AS action
FROM computed FULL JOIN stored_hour_visits s USING (sensor_mac, visit_date, visit_hour)
