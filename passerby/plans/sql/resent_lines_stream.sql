WITH $usable_lines
SELECT line_id, received_at, sensor_mac, device_mac, seen_at
FROM usable_lines
QUALIFY row_number() OVER (PARTITION BY line ORDER BY received_at, line_id) = 1
