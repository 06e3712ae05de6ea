WITH $usable_lines,
dwells AS (
    SELECT *, date_sub('minute', first(seen_at) OVER arrivals, seen_at) AS dwell
    FROM usable_lines
    WINDOW arrivals AS (PARTITION BY sensor_mac, visit_date, device_mac ORDER BY received_at, line_id)
),
batches AS (
    SELECT sensor_mac, visit_date, time_bucket(INTERVAL 30 SECOND, received_at) AS batch,
           count(*) FILTER (dwell >= 1) AS flow, count(*) FILTER (dwell >= 10) AS shop,
           CAST(coalesce(sum(dwell) FILTER (dwell >= 1), 0) AS BIGINT) AS total
    FROM dwells GROUP BY ALL
)
SELECT sensor_mac, visit_date, max(flow) AS max_batch_flow, max(shop) AS max_batch_shop,
       max(total // greatest(flow, 1)) AS max_batch_mean
FROM batches GROUP BY ALL
