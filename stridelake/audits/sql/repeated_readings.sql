FROM (
    SELECT 'accelerometer' AS feed, user_ AS key_value, timestamp_ AS reading_time, count(*) AS row_count,
        count(DISTINCT (x, y, z)) AS distinct_values, min(landedat) AS first_landedat, max(landedat) AS last_landedat
    FROM accelerometer_landing
    GROUP BY user_, timestamp_
    UNION ALL
    SELECT 'step_trainer', serialnumber, sensorreadingtime, count(*),
        count(DISTINCT [distancefromobject]), min(landedat), max(landedat)
    FROM step_trainer_landing
    GROUP BY serialnumber, sensorreadingtime
)
WHERE key_value IS NOT NULL AND reading_time IS NOT NULL AND row_count > 1
