flagged_lines AS (
    SELECT l.*, h.sensor_mac IS NOT NULL AS in_history,
           h.sensor_mac IS NULL AND row_number() OVER arrivals = 1 AS registers,
           h.sensor_mac IS NULL AND first(visit_date) OVER arrivals = visit_date AS is_new
    FROM usable_lines l
    LEFT JOIN device_history h ON h.sensor_mac = l.sensor_mac AND h.device_mac = l.device_mac
    WINDOW arrivals AS (PARTITION BY l.sensor_mac, l.device_mac ORDER BY received_at, line_id)
)
