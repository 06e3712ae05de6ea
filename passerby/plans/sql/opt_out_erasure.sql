WITH spelt AS (
    SELECT 'request' AS source, device_mac FROM device_tags WHERE tag = 'opt_out'
    UNION ALL SELECT 'sightings', device_mac FROM sightings
    UNION ALL SELECT 'history', device_mac FROM device_history
    UNION ALL SELECT 'feed', string_split(line, chr(9))[3] FROM feed_lines
)
SELECT translate(device_mac, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ :-', 'abcdefghijklmnopqrstuvwxyz') AS device_key,
       count(*) FILTER (source = 'sightings') AS sightings_removed,
       count(*) FILTER (source = 'history') AS history_removed,
       count(*) FILTER (source = 'feed') AS lines_removed
FROM spelt
GROUP BY device_key
HAVING device_key <> '' AND bool_or(source = 'request')
