WITH $at_sites,
gaps AS (
    SELECT *, seen_date - lag(seen_date) OVER (PARTITION BY site_id, device_mac ORDER BY seen_date) AS gap
    FROM site_dwells WHERE dwell >= 10
),
counted AS (
    SELECT site_id, CAST(gap AS INT) AS gap_days, count(*) AS return_count,
           count(DISTINCT device_mac) AS devices
    FROM gaps WHERE gap IS NOT NULL GROUP BY ALL
)
SELECT *, sum(return_count) OVER (PARTITION BY site_id ORDER BY gap_days)
          / sum(return_count) OVER (PARTITION BY site_id) AS cumulative_share
FROM counted
