WITH $at_sites, $dated_history,
weekly AS (
    SELECT DISTINCT site_id, device_mac, CAST(date_trunc('week', seen_at) AS DATE) AS week_start FROM at_sites
),
members AS (
    SELECT *, count(*) OVER (PARTITION BY site_id, cohort_week) AS cohort_size
    FROM (SELECT site_id, device_mac, min(week_start) AS cohort_week FROM weekly GROUP BY ALL) m
    WHERE NOT EXISTS (
        FROM dated_history h JOIN sensors s USING (sensor_mac)
        WHERE s.site_id = m.site_id AND h.device_mac = m.device_mac AND added_on < cohort_week
    )
)
SELECT site_id, cohort_week, CAST((week_start - cohort_week) // 7 AS INT) AS weeks_later, cohort_size,
       count(*) AS active_devices, count(*) / cohort_size AS retention
FROM members JOIN weekly USING (site_id, device_mac)
GROUP BY site_id, cohort_week, weeks_later, cohort_size
