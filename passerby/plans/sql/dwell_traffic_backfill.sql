WITH $heard
SELECT sensor_mac, visit_date,
       count(*) FILTER (dwell >= 1) AS passenger_flow, count(*) FILTER (dwell >= 10) AS shop_count,
       CAST(sum(dwell) // greatest(count(*) FILTER (dwell >= 1), 1) AS BIGINT) AS avg_duration_minute
FROM sensor_dwells GROUP BY ALL
