WITH $heard
SELECT d.sensor_mac, d.seen_date,
       count(DISTINCT device_mac) FILTER (v.seen_date = d.seen_date) AS devices_1d,
       count(DISTINCT device_mac) FILTER (v.seen_date >= d.seen_date - 6) AS devices_7d,
       count(DISTINCT device_mac) AS devices_28d
FROM (SELECT DISTINCT sensor_mac, seen_date FROM heard) d
JOIN sensor_dwells v ON v.sensor_mac = d.sensor_mac AND v.seen_date BETWEEN d.seen_date - 27 AND d.seen_date
GROUP BY ALL
