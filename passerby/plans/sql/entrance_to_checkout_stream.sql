WITH $usable_lines,
placed AS (FROM usable_lines JOIN sensors USING (sensor_mac) WHERE site_id IS NOT NULL)
SELECT c.line_id, c.site_id, c.device_mac, c.seen_at AS checkout_at, max(e.seen_at) AS entered_at,
       min(date_sub('second', e.seen_at, c.seen_at)) AS elapsed_s
FROM placed c
LEFT JOIN placed e ON e.zone = 'entrance' AND e.site_id = c.site_id AND e.device_mac = c.device_mac
                  AND e.seen_at < c.seen_at AND e.seen_at >= c.seen_at - INTERVAL 2 HOUR
WHERE c.zone = 'checkout'
GROUP BY ALL
