WITH $heard, $dated_history,
earliest AS (
    SELECT sensor_mac, device_mac, date_trunc('second', min(seen_at)) AS seen_at FROM heard GROUP BY ALL
)
SELECT e.sensor_mac, e.device_mac, if(h.sensor_mac IS NULL, 'inserted', 'backdated') AS action,
       strftime(seen_at, '%Y-%m-%d') AS add_date, strftime(seen_at, '%H:%M:%S') AS add_time,
       h.add_date AS previous_date, h.add_time AS previous_time
FROM earliest e LEFT JOIN dated_history h ON h.sensor_mac = e.sensor_mac AND h.device_mac = e.device_mac
WHERE h.sensor_mac IS NULL OR added_at > seen_at
