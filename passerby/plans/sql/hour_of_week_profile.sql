WITH $at_sites,
observed AS (SELECT DISTINCT site_id, seen_date, isodow(seen_date) AS weekday FROM at_sites),
hourly AS (
    SELECT site_id, seen_date, hour(seen_at) AS hour_of_day, count(DISTINCT device_mac) AS devices
    FROM at_sites GROUP BY ALL
),
week AS (SELECT site_id, unnest(range(168)) AS slot FROM (SELECT DISTINCT site_id FROM at_sites)),
grid AS (
    SELECT site_id, CAST(slot // 24 + 1 AS INT) AS weekday, CAST(slot % 24 AS INT) AS hour_of_day FROM week
)
SELECT site_id, grid.weekday, grid.hour_of_day, count(seen_date) AS observed_days,
       avg(coalesce(devices, 0)) FILTER (seen_date IS NOT NULL) AS mean_devices,
       max(coalesce(devices, 0)) FILTER (seen_date IS NOT NULL) AS max_devices
FROM grid
LEFT JOIN observed USING (site_id, weekday)
LEFT JOIN hourly USING (site_id, seen_date, hour_of_day)
GROUP BY ALL
