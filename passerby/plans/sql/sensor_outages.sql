WITH used AS (
    SELECT sensor_mac, site_id, seen_at,
           count(*) OVER (PARTITION BY sensor_mac) AS own_rows,
           count(*) OVER (PARTITION BY site_id) AS site_rows
    FROM sightings JOIN sensors USING (sensor_mac)
    WHERE site_id IS NOT NULL AND seen_at IS NOT NULL
),
gaps AS (
    SELECT *, lead(seen_at) OVER (PARTITION BY sensor_mac ORDER BY seen_at) AS silent_until
    FROM (SELECT DISTINCT * FROM used)
    QUALIFY silent_until - seen_at >= INTERVAL 6 HOUR
)
SELECT g.sensor_mac, g.seen_at AS silent_from, g.site_id, silent_until,
       date_sub('minute', g.seen_at, silent_until) AS silent_minutes, count(*) AS site_sightings
FROM gaps g
JOIN used o ON o.site_id = g.site_id AND o.sensor_mac <> g.sensor_mac
           AND o.seen_at > g.seen_at AND o.seen_at < silent_until
GROUP BY g.sensor_mac, g.seen_at, g.site_id, silent_until, g.own_rows, g.site_rows
HAVING count(*) * g.own_rows >= 30 * (g.site_rows - g.own_rows)
