WITH $usable_lines, $flagged_lines,
computed AS (
    SELECT sensor_mac, visit_date,
           count(DISTINCT device_mac) FILTER (is_new) AS new_devices,
           count(DISTINCT device_mac) FILTER (NOT is_new) AS old_devices
    FROM flagged_lines GROUP BY ALL
)
SELECT sensor_mac, visit_date,
       greatest(c.new_devices, s.new_devices) AS new_devices,
       greatest(c.old_devices, s.old_devices) AS old_devices
FROM computed c FULL JOIN stored_new_old s USING (sensor_mac, visit_date)
