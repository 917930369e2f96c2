SELECT sensorreadingtime, serialnumber AS step_trainer_serialnumber, distancefromobject,
    timestamp_ AS accelerometer_timestamp, user_ AS accelerometer_user, x, y, z,
    timestamp_ - sensorreadingtime AS gap_ms
FROM (SELECT *, row_number() OVER () AS row_id FROM step_trainer_landing)
JOIN customers_curated USING (serialnumber)
JOIN accelerometer_landing ON user_ = email AND timestamp_ BETWEEN sensorreadingtime - 100 AND sensorreadingtime + 100
QUALIFY row_number() OVER (
    PARTITION BY row_id, email ORDER BY abs(gap_ms), timestamp_, x NULLS FIRST, y NULLS FIRST, z NULLS FIRST
) = 1
