WITH $at_sites,
timed AS (
    SELECT site_id, seen_date, device_mac,
           CASE WHEN open_hour < close_hour THEN hour(seen_at) >= open_hour AND hour(seen_at) < close_hour
                ELSE hour(seen_at) >= open_hour OR hour(seen_at) < close_hour
           END AS is_open
    FROM at_sites JOIN sites USING (site_id)
    WHERE open_hour BETWEEN 0 AND 23 AND close_hour BETWEEN 0 AND 23
)
SELECT site_id, seen_date, count(DISTINCT device_mac) AS devices,
       count(DISTINCT device_mac) FILTER (NOT is_open) AS heard_while_closed,
       count(DISTINCT device_mac) - count(DISTINCT device_mac) FILTER (is_open) AS only_while_closed
FROM timed GROUP BY ALL
