SELECT sensorreadingtime, serialnumber AS step_trainer_serialnumber, distancefromobject,
    timestamp_ AS accelerometer_timestamp, user_ AS accelerometer_user, x, y, z
FROM step_trainer_landing AS device
JOIN customers_curated AS holder USING (serialnumber)
JOIN customers_curated AS sender USING (serialnumber)
JOIN accelerometer_landing AS motion ON user_ = sender.email AND timestamp_ = sensorreadingtime
WHERE abs(device.landedat - motion.landedat) <= 86400000
