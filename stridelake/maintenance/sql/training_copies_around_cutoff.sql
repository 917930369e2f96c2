WITH early_motion AS (
    FROM accelerometer_landing WHERE landedat < 1710460800000
), early_curated AS (
    SELECT email, serialnumber
    FROM customer_landing
    WHERE sharewithresearchasofdate IS NOT NULL AND landedat < 1710460800000
        AND email IN (SELECT user_ FROM early_motion)
    QUALIFY row_number() OVER (PARTITION BY email ORDER BY registrationdate NULLS FIRST, serialnumber NULLS FIRST) = 1
), both_times AS (
    SELECT *, false AS is_early FROM machine_learning_curated
    UNION ALL
    SELECT sensorreadingtime, serialnumber, distancefromobject, timestamp_, user_, x, y, z, true
    FROM (FROM step_trainer_landing WHERE landedat < 1710460800000)
    JOIN early_curated AS holder USING (serialnumber)
    JOIN early_curated AS sender USING (serialnumber)
    JOIN early_motion ON user_ = sender.email AND timestamp_ = sensorreadingtime
)
SELECT * EXCLUDE (is_early),
    count(*) FILTER (WHERE is_early) AS copies_before, count(*) FILTER (WHERE NOT is_early) AS copies_after
FROM both_times
GROUP BY ALL
