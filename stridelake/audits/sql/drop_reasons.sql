WITH explained AS (
    SELECT epoch_ms(landedat)::DATE AS landed_day, serialnumber,
        CASE
            WHEN serialnumber IS NULL THEN 'no_serial'
            WHEN NOT EXISTS (FROM customer_landing WHERE serialnumber = device.serialnumber) THEN 'unknown_serial'
            WHEN NOT EXISTS (
                FROM customer_landing WHERE serialnumber = device.serialnumber AND sharewithresearchasofdate IS NOT NULL
            ) THEN 'no_consent'
            WHEN NOT EXISTS (FROM customers_curated WHERE serialnumber = device.serialnumber) THEN 'not_curated'
            WHEN sensorreadingtime IS NULL THEN 'no_time'
            WHEN NOT EXISTS (
                FROM matches
                WHERE step_trainer_serialnumber = device.serialnumber AND sensorreadingtime = device.sensorreadingtime
            ) THEN 'no_motion'
            ELSE 'matched'
        END AS reason
    FROM step_trainer_landing AS device
)
SELECT landed_day, reason, count(*) AS reading_count, count(DISTINCT serialnumber) AS serial_count
FROM explained
GROUP BY ALL
