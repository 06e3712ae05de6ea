WITH RECURSIVE $heard,
links AS (
    SELECT a.sensor_mac, b.sensor_mac AS other
    FROM heard a JOIN heard b USING (device_mac, seen_at)
    GROUP BY ALL HAVING count(DISTINCT device_mac) >= 3
),
reachable AS (
    SELECT DISTINCT sensor_mac AS origin, sensor_mac FROM heard
    UNION
    SELECT origin, other FROM reachable JOIN links USING (sensor_mac)
),
members AS (SELECT sensor_mac, min(origin) AS cluster_id FROM reachable GROUP BY ALL),
clusters AS (
    SELECT cluster_id, count(DISTINCT sensor_mac) AS cluster_sensors,
           count(DISTINCT device_mac) AS cluster_devices
    FROM members JOIN heard USING (sensor_mac) GROUP BY ALL
)
SELECT sensor_mac, cluster_id, cluster_sensors, cluster_devices FROM members JOIN clusters USING (cluster_id)
