dated_history AS (
    SELECT *,
           CASE WHEN regexp_full_match(add_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND add_date >= '0001'
                THEN TRY_CAST(add_date AS DATE)
           END AS added_on,
           CASE WHEN regexp_full_match(add_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
                THEN added_on + TRY_CAST(add_time AS TIME)
           END AS added_at
    FROM device_history
)
