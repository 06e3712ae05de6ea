WITH $usable_lines,
gaps AS (
    SELECT sensor_mac, received_at AS silent_from,
           lead(received_at) OVER (PARTITION BY sensor_mac ORDER BY received_at) AS silent_until
    FROM (SELECT DISTINCT sensor_mac, received_at FROM usable_lines)
),
measured AS (SELECT *, coalesce(silent_until, (SELECT max(received_at) FROM feed_lines)) AS ending FROM gaps)
SELECT sensor_mac, silent_from, silent_until, date_sub('minute', silent_from, ending) AS silent_minutes
FROM measured
WHERE ending - silent_from > INTERVAL 60 MINUTE
