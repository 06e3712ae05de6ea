WITH $usable_lines,
delays AS (
    SELECT *, date_sub('second', seen_at, date_trunc('second', received_at)) AS delay,
           max(seen_at) OVER (PARTITION BY sensor_mac, visit_date ORDER BY received_at, line_id) AS latest
    FROM usable_lines
)
SELECT sensor_mac, visit_date, count(*) AS total_lines, count(*) FILTER (delay < 0) AS early_lines,
       count(*) FILTER (delay > 3600) AS over_hour, count(*) FILTER (delay > 86400) AS over_day,
       max(delay) AS max_delay_s, count(*) FILTER (seen_at < latest) AS out_of_order
FROM delays GROUP BY ALL
