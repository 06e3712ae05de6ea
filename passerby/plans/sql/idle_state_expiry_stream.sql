WITH $usable_lines,
fed AS (
    SELECT *, visit_date AS period, INTERVAL 24 HOUR AS timeout FROM usable_lines
    UNION ALL
    SELECT *, visit_date || ' ' || visit_hour, INTERVAL 60 MINUTE FROM usable_lines
),
gaps AS (
    SELECT *, received_at - lag(received_at) OVER (
        PARTITION BY sensor_mac, device_mac, period ORDER BY received_at, line_id
    ) AS gap
    FROM fed
),
numbered AS (
    SELECT *, count(*) FILTER (gap IS NULL OR gap > timeout) OVER (
        PARTITION BY sensor_mac, device_mac, period ORDER BY received_at, line_id
    ) AS life
    FROM gaps
)
SELECT sensor_mac, device_mac, period, CAST(life AS INT) AS life_no,
       min(received_at) AS opened_at, max(received_at) AS last_arrival, count(*) AS sightings
FROM numbered GROUP BY ALL
