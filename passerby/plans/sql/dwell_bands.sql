WITH $heard,
bands AS (
    SELECT sensor_mac, seen_date, band_start, count(*) AS devices
    FROM sensor_dwells
    ASOF JOIN (VALUES (0), (1), (5), (10), (30), (60), (240)) starts(band_start) ON dwell >= band_start
    GROUP BY ALL
)
SELECT *, devices / sum(devices) OVER (PARTITION BY sensor_mac, seen_date) AS share,
       CAST(sum(devices) OVER (PARTITION BY sensor_mac, seen_date ORDER BY band_start DESC) AS BIGINT)
           AS devices_at_least
FROM bands
