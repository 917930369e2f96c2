SELECT sensorreadingtime, step_trainer_serialnumber, distancefromobject, accelerometer_timestamp,
    sha256('research-export-1' || accelerometer_user) AS user_pseudonym, x, y, z
FROM machine_learning_curated
