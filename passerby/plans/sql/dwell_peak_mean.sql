WITH $usable_lines,
batches AS (
    SELECT DISTINCT sensor_mac, visit_date, time_bucket(INTERVAL 30 SECOND, received_at) AS batch
    FROM usable_lines
),
dwells AS (
    SELECT sensor_mac, visit_date, batch, device_mac, date_sub('minute', min(seen_at), max(seen_at)) AS dwell
    FROM batches JOIN usable_lines USING (sensor_mac, visit_date)
    WHERE received_at < batch + INTERVAL 30 SECOND
    GROUP BY ALL
),
means AS (
    SELECT sensor_mac, visit_date, batch,
           CAST(sum(dwell) // greatest(count(*) FILTER (dwell >= 1), 1) AS BIGINT) AS mean
    FROM dwells GROUP BY ALL
)
SELECT sensor_mac, visit_date, last(mean ORDER BY batch) AS avg_duration_minute,
       max(mean) AS peak_avg_duration_minute, first(batch ORDER BY mean DESC, batch) AS peak_batch
FROM means GROUP BY ALL
