WITH new_curated AS (
    SELECT email, serialnumber
    FROM customer_refresh
    WHERE sharewithresearchasofdate IS NOT NULL AND email IN (SELECT user_ FROM accelerometer_landing)
    QUALIFY row_number() OVER (PARTITION BY email ORDER BY registrationdate NULLS FIRST, serialnumber NULLS FIRST) = 1
), signed AS (
    SELECT *, -1 AS copies FROM machine_learning_curated
    UNION ALL
    SELECT sensorreadingtime, serialnumber, distancefromobject, timestamp_, user_, x, y, z, 1
    FROM step_trainer_landing
    JOIN new_curated AS holder USING (serialnumber)
    JOIN new_curated AS sender USING (serialnumber)
    JOIN accelerometer_landing ON user_ = sender.email AND timestamp_ = sensorreadingtime
)
SELECT * EXCLUDE (copies), sum(copies)::BIGINT AS copies_delta FROM signed GROUP BY ALL HAVING copies_delta <> 0
