WITH $usable_lines,
windowed AS (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, seen_at) - to_minutes(unnest([0, 5])) AS window_start
    FROM usable_lines JOIN sensors USING (sensor_mac)
    WHERE site_id IS NOT NULL
)
SELECT site_id, window_start, count(*) AS total_sightings, count(DISTINCT device_mac) AS devices
FROM windowed GROUP BY ALL
