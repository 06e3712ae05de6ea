WITH $usable_lines,
lags AS (SELECT *, date_sub('second', seen_at, date_trunc('second', received_at)) AS delay FROM usable_lines),
medians AS (
    SELECT sensor_mac, list(delay ORDER BY delay)[(count(*) + 1) // 2] AS median_lag_s FROM lags GROUP BY ALL
),
corrected AS (
    SELECT *, abs(median_lag_s) > 60 AS clock_wrong,
           seen_at + to_seconds(if(clock_wrong, median_lag_s, 0)) AS true_time
    FROM usable_lines JOIN medians USING (sensor_mac)
)
SELECT sensor_mac, count(*) AS total_lines, median_lag_s, clock_wrong,
       count(*) FILTER (date_trunc('hour', true_time) <> date_trunc('hour', seen_at)) AS wrong_hour_lines,
       count(*) FILTER (date_trunc('day', true_time) <> date_trunc('day', seen_at)) AS wrong_date_lines
FROM corrected GROUP BY ALL
