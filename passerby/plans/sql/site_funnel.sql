WITH $at_sites,
visitors AS (
    SELECT *,
           EXISTS (
               FROM at_sites s
               WHERE s.site_id = v.site_id AND s.device_mac = v.device_mac AND s.seen_date = v.seen_date
                 AND s.zone = 'checkout'
           ) AS paid,
           EXISTS (
               FROM at_sites s
               WHERE s.site_id = v.site_id AND s.device_mac = v.device_mac AND s.seen_date < v.seen_date
           ) AS known
    FROM site_dwells v
)
SELECT site_id, seen_date, count(*) AS devices, count(*) FILTER (dwell >= 1) AS passers_by,
       count(*) FILTER (dwell >= 10) AS shop_visitors,
       count(*) FILTER (dwell >= 10 AND paid) AS checkout_visitors,
       count(*) FILTER (dwell >= 10 AND known) AS returning_visitors,
       shop_visitors / nullif(passers_by, 0) AS capture_rate
FROM visitors GROUP BY site_id, seen_date
