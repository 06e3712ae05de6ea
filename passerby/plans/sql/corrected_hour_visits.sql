WITH $usable_lines,
medians AS (
    SELECT sensor_mac,
           quantile_disc(date_sub('second', seen_at, date_trunc('second', received_at)), 0.5) AS lag
    FROM usable_lines GROUP BY ALL
),
corrected AS (
    SELECT sensor_mac, device_mac, seen_at + to_seconds(if(abs(lag) > 60, lag, 0)) AS seen_at
    FROM usable_lines JOIN medians USING (sensor_mac)
)
SELECT sensor_mac, strftime(seen_at, '%Y-%m-%d') AS visit_date, strftime(seen_at, '%H') AS visit_hour,
       count(*) AS total_sightings, count(DISTINCT device_mac) AS unique_devices
FROM corrected GROUP BY ALL
