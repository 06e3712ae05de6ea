at_sites AS (
    SELECT *, CAST(seen_at AS DATE) AS seen_date
    FROM sightings JOIN sensors USING (sensor_mac)
    WHERE site_id IS NOT NULL AND device_mac IS NOT NULL AND seen_at IS NOT NULL
),
site_dwells AS (
    SELECT site_id, seen_date, device_mac, min(seen_at) AS first_seen, max(seen_at) AS last_seen,
           date_sub('minute', min(seen_at), max(seen_at)) AS dwell
    FROM at_sites GROUP BY ALL
)
