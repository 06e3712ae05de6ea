-- The peak depends on batching. This is its value when the feed fits into one batch.
WITH $usable_lines,
dwells AS (
    SELECT sensor_mac, visit_date, device_mac, date_sub('minute', min(seen_at), max(seen_at)) AS dwell
    FROM usable_lines GROUP BY ALL
),
computed AS (
    SELECT sensor_mac, visit_date,
           count(*) FILTER (dwell >= 1) AS flow, count(*) FILTER (dwell >= 10) AS shop,
           CAST(sum(dwell) // greatest(count(*) FILTER (dwell >= 1), 1) AS BIGINT) AS mean
    FROM dwells GROUP BY ALL
)
SELECT sensor_mac, visit_date,
       greatest(flow, s.passenger_flow) AS passenger_flow,
       greatest(shop, s.shop_count) AS shop_count,
       coalesce(mean, s.avg_duration_minute) AS avg_duration_minute,
       greatest(mean, s.avg_duration_minute) AS peak_avg_duration_minute
FROM computed FULL JOIN stored_dwell s USING (sensor_mac, visit_date)
