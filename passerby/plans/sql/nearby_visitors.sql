WITH $heard,
came_near AS (
    SELECT DISTINCT sensor_mac, seen_date, device_mac, true AS near
    FROM heard WHERE rssi BETWEEN -70 AND -1
)
SELECT sensor_mac, seen_date, count(*) AS devices, count(near) AS near_devices,
       count(*) FILTER (dwell >= 10) AS shop_count, count(near) FILTER (dwell >= 10) AS near_shop_count
FROM sensor_dwells LEFT JOIN came_near USING (sensor_mac, seen_date, device_mac) GROUP BY ALL
