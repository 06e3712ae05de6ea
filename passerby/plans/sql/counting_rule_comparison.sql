WITH $usable_lines,
positions AS (
    SELECT *, time_bucket(INTERVAL 30 SECOND, received_at) AS batch,
           row_number() OVER (PARTITION BY sensor_mac, visit_date, device_mac
                              ORDER BY received_at, line_id) AS position
    FROM usable_lines
),
batches AS (
    SELECT *, sum(position) OVER one_batch AS batch_total, count(*) OVER one_batch AS batch_lines
    FROM positions
    WINDOW one_batch AS (PARTITION BY sensor_mac, visit_date, batch)
)
SELECT sensor_mac, visit_date, count(*) AS total_sightings, count(DISTINCT device_mac) AS unique_devices,
       CAST(max(batch_total) AS BIGINT) AS max_batch_total, max(batch_lines) AS max_batch_lines
FROM batches GROUP BY ALL
