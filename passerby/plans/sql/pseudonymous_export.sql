WITH $at_sites
SELECT site_id, seen_date,
       sha256(concat_ws('|', 'example-secret', site_id, strftime(seen_date, '%Y-%m-%d'), device_mac))
           AS visitor_key,
       CAST(hour(first_seen) AS INT) AS first_hour, dwell AS dwell_minutes
FROM site_dwells
QUALIFY count(*) OVER (PARTITION BY site_id, seen_date) >= 5
