WITH RECURSIVE $at_sites,
shoppers AS (FROM site_dwells WHERE dwell >= 10),
links AS (
    SELECT a.device_mac, b.device_mac AS other
    FROM shoppers a JOIN shoppers b USING (site_id, seen_date)
    WHERE abs(date_sub('microsecond', a.first_seen, b.first_seen)) <= 30000000
      AND abs(date_sub('microsecond', a.last_seen, b.last_seen)) <= 30000000
    GROUP BY ALL HAVING count(DISTINCT seen_date) >= 2
),
reachable AS (
    SELECT DISTINCT device_mac AS origin, device_mac FROM shoppers
    UNION
    SELECT origin, other FROM reachable JOIN links USING (device_mac)
),
members AS (SELECT device_mac, min(origin) AS party FROM reachable GROUP BY ALL),
present AS (
    SELECT site_id, seen_date, party, count(*) AS size
    FROM shoppers JOIN members USING (device_mac) GROUP BY ALL
)
SELECT site_id, seen_date, CAST(sum(size) AS BIGINT) AS shop_visitors, count(*) AS parties,
       max(size) AS largest_party
FROM present GROUP BY ALL
