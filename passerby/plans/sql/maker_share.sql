WITH addresses AS (
    SELECT DISTINCT site_id,
           translate(device_mac, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS address
    FROM sightings JOIN sensors USING (sensor_mac)
    WHERE site_id IS NOT NULL AND device_mac IS NOT NULL
),
classed AS (
    SELECT site_id, maker,
           CASE WHEN NOT regexp_full_match(address, '[0-9a-f]{2}(:[0-9a-f]{2}){5}') THEN 'malformed'
                WHEN address[2] IN ('2', '3', '6', '7', 'a', 'b', 'e', 'f') THEN 'random'
                WHEN prefix IS NOT NULL THEN 'listed'
                ELSE 'unlisted'
           END AS address_class
    FROM addresses LEFT JOIN mac_prefixes ON starts_with(address, lower(prefix))
    QUALIFY row_number() OVER (PARTITION BY site_id, address ORDER BY length(prefix) DESC, prefix) = 1
),
counted AS (
    SELECT site_id, address_class, if(address_class = 'listed', maker, NULL) AS maker, count(*) AS devices
    FROM classed GROUP BY ALL
)
SELECT *, devices / sum(devices) OVER (PARTITION BY site_id) AS share FROM counted
