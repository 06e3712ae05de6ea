WITH $at_sites, $numbered_visits,
visits AS (
    SELECT site_id, device_mac, visit_no, min(seen_at) AS started_at, max(seen_at) AS ended_at
    FROM numbered_visits GROUP BY ALL
),
counted AS (
    SELECT v.site_id, v.device_mac, v.started_at, count(*) AS present
    FROM visits v JOIN visits o ON o.site_id = v.site_id AND v.started_at BETWEEN o.started_at AND o.ended_at
    GROUP BY ALL
)
SELECT site_id, CAST(started_at AS DATE) AS seen_date, count(*) AS visits_started,
       max(present) AS peak_devices, first(started_at ORDER BY present DESC, started_at) AS peak_at
FROM counted GROUP BY ALL
