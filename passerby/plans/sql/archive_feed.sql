WITH $usable_lines
SELECT sensor_mac, seen_at, device_mac,
       CASE WHEN regexp_full_match(signal, '-?[0-9]{1,3}') THEN TRY_CAST(signal AS INT) END AS rssi,
       CAST(received_at AS DATE) AS arrival_date
FROM usable_lines
