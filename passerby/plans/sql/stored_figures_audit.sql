WITH hourly AS (
    SELECT sensor_mac, visit_date, sum(total_sightings) AS total FROM stored_hour_visits GROUP BY ALL
),
held AS (
    SELECT sensor_mac, visit_date FROM stored_day_visits
    UNION ALL SELECT sensor_mac, visit_date FROM hourly
    UNION ALL SELECT sensor_mac, visit_date FROM stored_dwell
    UNION ALL SELECT sensor_mac, visit_date FROM stored_new_old
)
SELECT sensor_mac, visit_date, 'missing' AS rule, count(*) AS left_value, CAST(4 AS BIGINT) AS right_value
FROM held GROUP BY sensor_mac, visit_date HAVING count(*) < 4
UNION ALL
SELECT sensor_mac, visit_date, 'unique_over_total', unique_devices, total_sightings
FROM stored_day_visits WHERE unique_devices > total_sightings
UNION ALL
SELECT sensor_mac, visit_date, 'hour_sum', CAST(total AS BIGINT), total_sightings
FROM hourly JOIN stored_day_visits USING (sensor_mac, visit_date) WHERE total <> total_sightings
UNION ALL
SELECT sensor_mac, visit_date, 'shop_over_flow', shop_count, passenger_flow
FROM stored_dwell WHERE shop_count > passenger_flow
UNION ALL
SELECT sensor_mac, visit_date, 'flow_over_unique', passenger_flow, unique_devices
FROM stored_dwell JOIN stored_day_visits USING (sensor_mac, visit_date) WHERE passenger_flow > unique_devices
UNION ALL
SELECT sensor_mac, visit_date, 'new_old_sum', new_devices + old_devices, unique_devices
FROM stored_new_old JOIN stored_day_visits USING (sensor_mac, visit_date)
WHERE new_devices + old_devices <> unique_devices
