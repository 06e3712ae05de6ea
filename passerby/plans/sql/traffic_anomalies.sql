WITH $at_sites,
daily AS (
    SELECT site_id, seen_date, isodow(seen_date) >= 6 AS weekend, count(*) AS devices
    FROM site_dwells GROUP BY ALL
),
usual AS (SELECT *, median(devices) OVER (PARTITION BY site_id, weekend) AS usual_devices FROM daily)
SELECT site_id, seen_date, devices, usual_devices,
       CASE WHEN count(*) OVER peers >= 5 THEN
           (devices - usual_devices) / greatest(1.4826 * median(abs(devices - usual_devices)) OVER peers, 1)
       END AS score,
       coalesce(abs(score) > 3.5, false) AS is_anomaly
FROM usual
WINDOW peers AS (PARTITION BY site_id, weekend)
