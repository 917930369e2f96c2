SELECT serialnumber, user_ AS email, count(DISTINCT timestamp_) AS shared_times
FROM step_trainer_landing JOIN accelerometer_trusted ON timestamp_ = sensorreadingtime
WHERE serialnumber IS NOT NULL
GROUP BY ALL
HAVING shared_times >= 3
