WITH $usable_lines, $flagged_lines
SELECT line_id, sensor_mac, device_mac, visit_date, in_history, registers,
       bool_or(registers) OVER (
           PARTITION BY sensor_mac, device_mac, visit_date ORDER BY received_at, line_id
       ) AS is_new
FROM flagged_lines
