WITH $heard,
shops AS (
    SELECT sensor_mac, seen_date, count(*) AS shop_count FROM sensor_dwells WHERE dwell >= 10 GROUP BY ALL
),
hourly AS (
    SELECT sensor_mac, seen_date, CAST(hour(seen_at) AS INT) AS peak_hour,
           count(DISTINCT device_mac) AS peak_hour_devices
    FROM heard GROUP BY ALL
),
peaks AS (
    FROM hourly
    QUALIFY row_number() OVER (PARTITION BY sensor_mac, seen_date
                               ORDER BY peak_hour_devices DESC, peak_hour) = 1
)
SELECT city, seen_date,
       CAST(row_number() OVER (PARTITION BY city, seen_date ORDER BY shop_count DESC, sensor_mac) AS INT)
           AS place,
       sensor_mac, shop_count, peak_hour, peak_hour_devices
FROM shops
JOIN peaks USING (sensor_mac, seen_date) JOIN sensors USING (sensor_mac) JOIN sites USING (site_id)
WHERE city IS NOT NULL
QUALIFY place <= 3
