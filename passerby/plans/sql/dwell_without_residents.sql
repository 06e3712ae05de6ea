WITH $heard, $at_sites,
regulars AS (
    SELECT site_id, device_mac, count(*) FILTER (dwell >= 240) >= 5 AS stays_long
    FROM site_dwells GROUP BY ALL
),
marked AS (
    SELECT sensor_mac, seen_date,
           stays_long OR device_mac IN (SELECT device_mac FROM device_tags WHERE tag IN ('staff', 'fixture'))
               AS resident,
           dwell
    FROM sensor_dwells JOIN sensors USING (sensor_mac) JOIN regulars USING (site_id, device_mac)
)
SELECT sensor_mac, seen_date, count(*) FILTER (resident) AS resident_devices,
       count(*) FILTER (NOT resident AND dwell >= 1) AS passenger_flow,
       count(*) FILTER (NOT resident AND dwell >= 10) AS shop_count,
       CAST(sum(if(resident, 0, dwell)) // greatest(passenger_flow, 1) AS BIGINT) AS avg_duration_minute
FROM marked GROUP BY sensor_mac, seen_date
