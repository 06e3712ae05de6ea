WITH $heard, $usable_lines
SELECT sensor_mac, device_mac, min(seen_at) AS first_seen, max(seen_at) AS last_seen,
       count(*) AS sightings, count(DISTINCT CAST(seen_at AS DATE)) AS active_days
FROM (
    SELECT sensor_mac, device_mac, seen_at FROM heard
    UNION ALL
    SELECT sensor_mac, device_mac, seen_at FROM usable_lines
)
GROUP BY ALL
