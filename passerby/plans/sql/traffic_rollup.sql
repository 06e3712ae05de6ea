WITH $at_sites
SELECT CASE grouping(city, site_id, seen_date)
           WHEN 0 THEN 'site_day' WHEN 1 THEN 'site' WHEN 2 THEN 'city_day' WHEN 3 THEN 'city'
           WHEN 6 THEN 'day' ELSE 'all'
       END AS level,
       city, site_id, seen_date, count(*) AS total_sightings, count(DISTINCT device_mac) AS unique_devices
FROM at_sites LEFT JOIN sites USING (site_id)
GROUP BY GROUPING SETS (
    (city, site_id, seen_date), (city, site_id), (city, seen_date), (city), (seen_date), ()
)
HAVING count(*) > 0
