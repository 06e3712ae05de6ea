WITH $usable_lines
SELECT line_id, sensor_mac, device_mac, visit_date, visit_hour,
       row_number() OVER (
           PARTITION BY sensor_mac, device_mac, visit_date ORDER BY received_at, line_id
       ) AS day_count,
       row_number() OVER (
           PARTITION BY sensor_mac, device_mac, visit_date, visit_hour ORDER BY received_at, line_id
       ) AS hour_count
FROM usable_lines
