WITH $usable_lines, $flagged_lines,
visitors AS (
    SELECT sensor_mac, visit_date, device_mac, is_new, count(*) AS lines,
           date_sub('minute', min(seen_at), max(seen_at)) AS dwell
    FROM flagged_lines GROUP BY ALL
),
hourly AS (
    SELECT sensor_mac, visit_date, visit_hour, count(DISTINCT device_mac) AS devices
    FROM usable_lines GROUP BY ALL
),
peaks AS (SELECT sensor_mac, visit_date, max(devices) AS peak_hour_devices FROM hourly GROUP BY ALL)
SELECT sensor_mac, visit_date, CAST(sum(lines) AS BIGINT) AS total_sightings, count(*) AS unique_devices,
       peak_hour_devices,
       count(*) FILTER (dwell >= 1) AS passenger_flow, count(*) FILTER (dwell >= 10) AS shop_count,
       count(*) FILTER (is_new) AS new_devices, count(*) FILTER (NOT is_new) AS old_devices
FROM visitors JOIN peaks USING (sensor_mac, visit_date)
GROUP BY ALL
