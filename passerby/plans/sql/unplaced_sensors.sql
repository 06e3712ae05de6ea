WITH $heard, $at_sites,
unplaced AS (
    SELECT sensor_mac, device_mac, date_trunc('minute', seen_at) AS moment
    FROM heard LEFT JOIN sensors USING (sensor_mac)
    WHERE site_id IS NULL
),
whereabouts AS (
    SELECT device_mac, date_trunc('minute', seen_at) AS moment, min(site_id) AS site_id
    FROM at_sites GROUP BY ALL HAVING count(DISTINCT site_id) = 1
),
votes AS (
    SELECT sensor_mac, site_id, count(DISTINCT device_mac) AS witnesses
    FROM unplaced JOIN whereabouts USING (device_mac, moment) GROUP BY ALL
),
winners AS (
    FROM votes QUALIFY row_number() OVER (PARTITION BY sensor_mac ORDER BY witnesses DESC, site_id) = 1
)
SELECT sensor_mac, count(*) AS sightings, site_id AS likely_site_id, coalesce(witnesses, 0) AS witnesses
FROM unplaced LEFT JOIN winners USING (sensor_mac) GROUP BY ALL
