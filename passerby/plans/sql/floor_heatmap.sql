WITH $at_sites,
readings AS (
    SELECT site_id, device_mac, time_bucket(INTERVAL 30 SECOND, seen_at) AS slot, sensor_mac, x_m, y_m,
           pow(10, max(rssi) / 20) AS weight
    FROM at_sites WHERE rssi BETWEEN -120 AND -1 AND isfinite(x_m) AND isfinite(y_m)
    GROUP BY ALL
),
located AS (
    SELECT site_id, device_mac, slot,
           CAST(floor(round(sum(weight * x_m) / sum(weight), 6) / 5) AS BIGINT) AS cell_x,
           CAST(floor(round(sum(weight * y_m) / sum(weight), 6) / 5) AS BIGINT) AS cell_y
    FROM readings GROUP BY ALL
),
cells AS (
    SELECT site_id, cell_x, cell_y, count(*) AS fixes, count(DISTINCT device_mac) AS devices
    FROM located GROUP BY ALL
)
SELECT *, fixes / sum(fixes) OVER (PARTITION BY site_id) AS share FROM cells
