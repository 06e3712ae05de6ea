WITH $usable_lines, $heard, $dated_history,
lines AS (
    SELECT *, received_at >= DATE '2025-04-05' AS is_later
    FROM usable_lines
    WHERE NOT is_later OR translate(device_mac, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ :-', 'abcdefghijklmnopqrstuvwxyz') NOT IN (
        SELECT translate(t.device_mac, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ :-', 'abcdefghijklmnopqrstuvwxyz') AS device_key
        FROM device_tags t WHERE tag = 'opt_out' AND device_key <> ''
    )
),
first_lines AS (
    FROM lines QUALIFY row_number() OVER (PARTITION BY sensor_mac, device_mac, is_later ORDER BY received_at, line_id) = 1
),
registered_before AS (
    FROM first_lines ANTI JOIN device_history USING (sensor_mac, device_mac) WHERE NOT is_later
),
maintained AS (
    SELECT sensor_mac, device_mac FROM dated_history WHERE added_on IS NULL OR added_on >= DATE '2024-10-02'
    UNION SELECT sensor_mac, device_mac FROM registered_before WHERE visit_date >= '2024-10-02'
    UNION SELECT sensor_mac, device_mac FROM heard
),
registering AS (
    SELECT line_id FROM registered_before
    UNION ALL SELECT line_id FROM first_lines ANTI JOIN maintained USING (sensor_mac, device_mac) WHERE is_later
),
visitors AS (
    SELECT sensor_mac, visit_date, device_mac, bool_or(line_id IN (FROM registering)) AS is_new FROM lines GROUP BY ALL
)
SELECT sensor_mac, visit_date, count(*) FILTER (is_new) AS new_devices, count(*) FILTER (NOT is_new) AS old_devices
FROM visitors GROUP BY ALL
