WITH $at_sites,
members AS (
    FROM (SELECT DISTINCT site_id, device_mac FROM at_sites)
    QUALIFY count(*) OVER (PARTITION BY device_mac) <= 50
),
sized AS (SELECT *, count(*) OVER (PARTITION BY site_id) AS audience FROM members)
SELECT a.site_id AS site_a, b.site_id AS site_b, count(*) AS shared_devices,
       a.audience AS devices_a, b.audience AS devices_b,
       count(*) / (a.audience + b.audience - count(*)) AS jaccard
FROM sized a JOIN sized b ON a.device_mac = b.device_mac AND a.site_id < b.site_id
GROUP BY a.site_id, b.site_id, a.audience, b.audience
