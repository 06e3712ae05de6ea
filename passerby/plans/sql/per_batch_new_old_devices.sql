WITH $usable_lines, $flagged_lines,
batches AS (
    SELECT sensor_mac, visit_date, time_bucket(INTERVAL 30 SECOND, received_at) AS batch,
           count(*) FILTER (is_new) AS new_lines, count(*) FILTER (NOT is_new) AS old_lines
    FROM flagged_lines GROUP BY ALL
)
SELECT sensor_mac, visit_date, max(new_lines) AS max_batch_new, max(old_lines) AS max_batch_old
FROM batches GROUP BY ALL
