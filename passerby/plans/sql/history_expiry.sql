WITH $heard, $dated_history,
activity AS (
    SELECT sensor_mac, device_mac, DATE '2025-03-31' - greatest(max(added_on), max(seen_date)) AS idle_days
    FROM dated_history LEFT JOIN heard USING (sensor_mac, device_mac) GROUP BY ALL
)
SELECT sensor_mac, count(*) FILTER (idle_days > 180) AS removed_pairs,
       count(*) FILTER (idle_days IS NULL OR idle_days <= 180) AS kept_pairs,
       count(*) FILTER (idle_days IS NULL) AS undated_pairs
FROM activity GROUP BY ALL
