WITH $usable_lines, $flagged_lines,
spans AS (
    SELECT *, date_sub('minute', min(seen_at) OVER arrivals, max(seen_at) OVER arrivals) AS dwell_minutes
    FROM flagged_lines
    WINDOW arrivals AS (PARTITION BY sensor_mac, visit_date, device_mac ORDER BY received_at, line_id)
)
SELECT sensor_mac, visit_date, device_mac, line_id, received_at, dwell_minutes, in_history
FROM spans
WHERE dwell_minutes >= 10
QUALIFY row_number() OVER (PARTITION BY sensor_mac, visit_date, device_mac ORDER BY received_at, line_id) = 1
