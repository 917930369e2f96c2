WITH declining AS (
    SELECT DISTINCT serialnumber, email, curated_holders
    FROM customer_landing
    ANTI JOIN customer_trusted USING (email)
    JOIN (SELECT serialnumber, count(*) AS curated_holders FROM customers_curated GROUP BY ALL) USING (serialnumber)
    WHERE email IS NOT NULL
), exposed AS (
    SELECT serialnumber, email, sensorreadingtime
    FROM declining
    JOIN step_trainer_landing USING (serialnumber)
    SEMI JOIN accelerometer_landing ON user_ = email AND timestamp_ = sensorreadingtime
)
SELECT serialnumber, email, curated_holders, count(sensorreadingtime) AS exposed_readings,
    min(sensorreadingtime) AS first_exposed, max(sensorreadingtime) AS last_exposed
FROM declining LEFT JOIN exposed USING (serialnumber, email)
GROUP BY ALL
