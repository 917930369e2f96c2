WITH in_force AS (
    SELECT user_, timestamp_,
        (SELECT max(lastupdatedate) FROM customer_landing WHERE email = user_ AND lastupdatedate <= timestamp_)
        AS record_time
    FROM accelerometer_landing
    WHERE user_ IS NOT NULL AND timestamp_ IS NOT NULL
)
SELECT *,
    CASE
        WHEN record_time IS NULL THEN 'no_record'
        WHEN EXISTS (
            FROM customer_landing
            WHERE email = user_ AND lastupdatedate = record_time
                AND coalesce(sharewithresearchasofdate > timestamp_, true)
        ) THEN 'refused'
        ELSE 'allowed'
    END AS consent_state
FROM in_force
