gaps AS (
    SELECT *, seen_at - lag(seen_at) OVER (PARTITION BY site_id, device_mac ORDER BY seen_at) AS gap
    FROM at_sites
),
numbered_visits AS (
    SELECT *, CAST(count(*) FILTER (gap IS NULL OR gap > INTERVAL 30 MINUTE)
                   OVER (PARTITION BY site_id, device_mac ORDER BY seen_at) AS INT) AS visit_no
    FROM gaps
)
