WITH $at_sites
SELECT site_id, device_mac, count(*) AS visit_days, CAST(sum(dwell) AS BIGINT) AS total_minutes,
       CAST(DATE '2025-03-30' - max(seen_date) AS INT) AS days_since,
       CASE WHEN days_since > 14 THEN 'lapsed' WHEN visit_days = 1 THEN 'single'
            WHEN visit_days <= 4 THEN 'repeat' ELSE 'loyal'
       END AS segment
FROM site_dwells
WHERE dwell >= 10 AND seen_date <= DATE '2025-03-30'
GROUP BY site_id, device_mac
