WITH $heard
SELECT sensor_mac, visit_date, device_mac, count(*) AS sightings,
       CAST(count(DISTINCT hour(seen_at)) AS INT) AS active_hours,
       min(seen_at) AS first_seen, max(seen_at) AS last_seen,
       date_sub('minute', first_seen, last_seen) AS dwell_minutes,
       CASE WHEN dwell_minutes = 0 THEN 'brief' WHEN dwell_minutes < 10 THEN 'passer_by'
            ELSE 'shop_visitor'
       END AS visitor_class
FROM heard GROUP BY sensor_mac, visit_date, device_mac
