WITH $at_sites,
weekly AS (
    SELECT DISTINCT site_id, device_mac, CAST(date_trunc('week', seen_at) AS DATE) AS week_start FROM at_sites
),
audiences AS (SELECT site_id, week_start, list(device_mac) AS members FROM weekly GROUP BY ALL),
firsts AS (
    SELECT site_id, week_start, count(*) AS newcomers
    FROM (SELECT site_id, device_mac, min(week_start) AS week_start FROM weekly GROUP BY ALL)
    GROUP BY ALL
)
SELECT a.site_id, a.week_start, len(a.members) AS devices, coalesce(newcomers, 0) AS first_time,
       coalesce(len(list_intersect(a.members, b.members)), 0) AS kept,
       devices - first_time - kept AS won_back,
       coalesce(len(b.members), 0) - kept AS lost,
       (devices - len(b.members)) / len(b.members) AS growth
FROM audiences a
LEFT JOIN firsts f ON f.site_id = a.site_id AND f.week_start = a.week_start
LEFT JOIN audiences b ON b.site_id = a.site_id AND b.week_start = a.week_start - 7
