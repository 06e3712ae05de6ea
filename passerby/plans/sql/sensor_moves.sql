WITH $heard,
kept AS (
    FROM heard
    QUALIFY row_number() OVER (PARTITION BY device_mac, seen_at ORDER BY rssi DESC NULLS LAST, sensor_mac) = 1
),
steps AS (
    SELECT device_mac, sensor_mac AS from_sensor, lead(sensor_mac) OVER track AS to_sensor,
           date_sub('microsecond', seen_at, lead(seen_at) OVER track) AS micros
    FROM kept
    WINDOW track AS (PARTITION BY device_mac ORDER BY seen_at)
),
routes AS (
    SELECT from_sensor, to_sensor, count(*) AS moves, count(DISTINCT device_mac) AS devices,
           list(micros // 1000000 ORDER BY micros)[(count(*) + 1) // 2] AS median_seconds
    FROM steps WHERE from_sensor <> to_sensor AND micros <= 1800000000
    GROUP BY ALL
)
SELECT *, moves / sum(moves) OVER (PARTITION BY from_sensor) AS share FROM routes
