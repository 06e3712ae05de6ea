WITH $heard,
slots AS (
    SELECT device_mac, time_bucket(INTERVAL 30 SECOND, seen_at) AS slot_start, sensor_mac AS sensor,
           if(rssi BETWEEN -120 AND -1, rssi, NULL) AS signal
    FROM heard
)
SELECT device_mac, slot_start, first(sensor ORDER BY signal DESC NULLS LAST, sensor) AS sensor_mac,
       max(signal) AS rssi, CAST(count(DISTINCT sensor) AS INT) AS heard_by
FROM slots GROUP BY ALL
