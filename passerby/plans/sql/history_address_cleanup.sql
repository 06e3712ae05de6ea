WITH $dated_history,
bare AS (
    SELECT regexp_replace(sensor_mac, '[ :-]', '', 'g') AS sensor,
           regexp_replace(device_mac, '[ :-]', '', 'g') AS device, added_at
    FROM dated_history
)
SELECT array_to_string(regexp_extract_all(lower(sensor), '..'), ':') AS sensor_mac,
       array_to_string(regexp_extract_all(lower(device), '..'), ':') AS device_mac,
       count(*) AS spellings, min(added_at) AS added_at
FROM bare
WHERE regexp_full_match(sensor, '[0-9a-fA-F]{12}') AND regexp_full_match(device, '[0-9a-fA-F]{12}')
GROUP BY ALL
