WITH $usable_lines,
numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY sensor_mac, visit_date, device_mac ORDER BY received_at, line_id
    ) AS place
    FROM usable_lines
),
batches AS (
    SELECT sensor_mac, visit_date, time_bucket(INTERVAL 30 SECOND, received_at) AS batch,
           CAST(sum(place) AS BIGINT) AS total, count(*) AS lines
    FROM numbered GROUP BY ALL
)
SELECT sensor_mac, visit_date, max(total) AS max_batch_total, max(lines) AS max_batch_lines
FROM batches GROUP BY ALL
