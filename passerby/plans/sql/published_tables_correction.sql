WITH $usable_lines, $heard,
records AS (
    SELECT sensor_mac, visit_date, device_mac, seen_at FROM usable_lines
    UNION ALL SELECT sensor_mac, visit_date, device_mac, seen_at FROM heard
),
dwells AS (
    SELECT sensor_mac, visit_date, device_mac, date_sub('minute', min(seen_at), max(seen_at)) AS dwell
    FROM records GROUP BY ALL
),
stored AS (
    SELECT 'day' AS table_name, * FROM stored_day_visits
    UNION ALL BY NAME SELECT 'hour' AS table_name, * FROM stored_hour_visits
    UNION ALL BY NAME SELECT 'dwell' AS table_name, * FROM stored_dwell
),
candidates AS (
    FROM stored ANTI JOIN heard USING (sensor_mac, visit_date)
    UNION ALL BY NAME
    SELECT 'day' AS table_name, sensor_mac, visit_date,
           count(*) AS total_sightings, count(DISTINCT device_mac) AS unique_devices
    FROM records GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'hour' AS table_name, sensor_mac, visit_date, strftime(seen_at, '%H') AS visit_hour,
           count(*) AS total_sightings, count(DISTINCT device_mac) AS unique_devices
    FROM records GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'dwell' AS table_name, sensor_mac, visit_date,
           count(*) FILTER (dwell >= 1) AS passenger_flow, count(*) FILTER (dwell >= 10) AS shop_count,
           CAST(sum(dwell) // greatest(count(*) FILTER (dwell >= 1), 1) AS BIGINT) AS computed_mean
    FROM dwells GROUP BY ALL
)
SELECT table_name, sensor_mac, visit_date, visit_hour,
       max(total_sightings) AS total_sightings, max(unique_devices) AS unique_devices,
       max(passenger_flow) AS passenger_flow, max(shop_count) AS shop_count,
       coalesce(max(computed_mean), max(avg_duration_minute)) AS avg_duration_minute
FROM candidates GROUP BY ALL
