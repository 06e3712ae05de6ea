WITH $usable_lines,
arrived AS (
    SELECT time_bucket(INTERVAL 30 SECOND, f.received_at) AS batch_start, sensor_mac,
           f.received_at - seen_at AS delay,
           count(sensor_mac) OVER (PARTITION BY batch_start, sensor_mac) AS sensor_lines
    FROM feed_lines f LEFT JOIN usable_lines USING (line_id)
)
SELECT batch_start, count(*) AS total_lines, count(*) - count(sensor_mac) AS rejected_lines,
       count(DISTINCT sensor_mac) AS active_sensors, max(sensor_lines) AS top_sensor_lines,
       count(*) FILTER (delay > INTERVAL 5 MINUTE) AS delayed_lines
FROM arrived GROUP BY ALL
