heard AS (
    SELECT *, CAST(seen_at AS DATE) AS seen_date, strftime(seen_at, '%Y-%m-%d') AS visit_date
    FROM sightings
    WHERE sensor_mac IS NOT NULL AND device_mac IS NOT NULL AND seen_at IS NOT NULL
),
sensor_dwells AS (
    SELECT sensor_mac, seen_date, visit_date, device_mac,
           date_sub('minute', min(seen_at), max(seen_at)) AS dwell
    FROM heard GROUP BY ALL
)
