WITH $usable_lines, $flagged_lines
SELECT sensor_mac, device_mac, add_date, add_time, false AS inserted FROM device_history
UNION ALL
SELECT sensor_mac, device_mac, visit_date, visit_time, true FROM flagged_lines WHERE registers
