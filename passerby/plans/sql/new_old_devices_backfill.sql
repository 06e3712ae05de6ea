WITH $heard, $dated_history,
flagged AS (
    SELECT sensor_mac, visit_date,
           seen_date = min(seen_date) OVER (PARTITION BY sensor_mac, device_mac) AND NOT EXISTS (
               FROM dated_history h
               WHERE h.sensor_mac = v.sensor_mac AND h.device_mac = v.device_mac
                 AND (added_on IS NULL OR added_on < v.seen_date)
           ) AS is_new
    FROM sensor_dwells v
)
SELECT sensor_mac, visit_date,
       count(*) FILTER (is_new) AS new_devices, count(*) FILTER (NOT is_new) AS old_devices
FROM flagged GROUP BY ALL
