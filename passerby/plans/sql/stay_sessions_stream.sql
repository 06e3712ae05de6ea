WITH $usable_lines,
gaps AS (
    SELECT *, seen_at - lag(seen_at) OVER (PARTITION BY sensor_mac, device_mac ORDER BY seen_at) AS gap
    FROM usable_lines
),
numbered AS (
    SELECT *, count(*) FILTER (gap IS NULL OR gap > INTERVAL 30 MINUTE)
              OVER (PARTITION BY sensor_mac, device_mac ORDER BY seen_at) AS stay
    FROM gaps
)
SELECT sensor_mac, device_mac, min(seen_at) AS started_at, max(seen_at) AS ended_at, count(*) AS sightings,
       date_sub('minute', min(seen_at), max(seen_at)) AS stay_minutes
FROM numbered GROUP BY sensor_mac, device_mac, stay
