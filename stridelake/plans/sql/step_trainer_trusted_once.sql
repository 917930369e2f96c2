SELECT sensorreadingtime, serialnumber, distancefromobject
FROM step_trainer_landing
WHERE serialnumber IN (SELECT serialnumber FROM customers_curated)
