WITH counted AS (
    SELECT email, serialnumber,
        (SELECT count(DISTINCT timestamp_) FROM accelerometer_landing WHERE user_ = email) AS motion_times,
        (SELECT count(DISTINCT sensorreadingtime) FROM step_trainer_landing WHERE serialnumber = curated.serialnumber)
        AS device_times,
        (SELECT count(DISTINCT sensorreadingtime) FROM matches WHERE accelerometer_user = email) AS shared_times,
        (SELECT count(*) FROM machine_learning_curated WHERE accelerometer_user = email) AS training_rows
    FROM customers_curated AS curated
)
SELECT email, serialnumber, motion_times, device_times, shared_times,
    shared_times / nullif(device_times, 0) AS match_rate, training_rows,
    training_rows / nullif(sum(training_rows) OVER (), 0) AS training_share
FROM counted
