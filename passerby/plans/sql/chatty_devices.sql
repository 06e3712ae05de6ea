WITH $heard
SELECT sensor_mac, device_mac,
       CAST(sum(count(*)) OVER (PARTITION BY sensor_mac) AS BIGINT) AS sensor_sightings,
       count(*) AS approx_sightings
FROM heard
GROUP BY sensor_mac, device_mac
QUALIFY approx_sightings * 50 >= sensor_sightings
