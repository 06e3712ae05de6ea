WITH $at_sites,
kept AS (
    FROM at_sites WHERE zone IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY site_id, device_mac, seen_at ORDER BY rssi DESC NULLS LAST, sensor_mac
    ) = 1
),
steps AS (
    SELECT *, coalesce(seen_at - lag(seen_at) OVER track > INTERVAL 30 MINUTE, true) AS opens,
           zone <> lag(zone) OVER track AS changes
    FROM kept
    WINDOW track AS (PARTITION BY site_id, device_mac ORDER BY seen_at)
),
entries AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY site_id, device_mac ORDER BY seen_at) AS visit_no
    FROM steps WHERE opens OR changes
),
paths AS (
    SELECT site_id, zone AS zone_1, lead(zone) OVER visit AS zone_2, lead(zone, 2) OVER visit AS zone_3
    FROM entries
    WINDOW visit AS (PARTITION BY site_id, device_mac, visit_no ORDER BY seen_at)
),
counted AS (SELECT *, count(*) AS occurrences FROM paths WHERE zone_3 IS NOT NULL GROUP BY ALL)
SELECT site_id,
       CAST(row_number() OVER (PARTITION BY site_id ORDER BY occurrences DESC, zone_1, zone_2, zone_3) AS INT)
           AS place,
       zone_1, zone_2, zone_3, occurrences
FROM counted
QUALIFY place <= 5
