WITH votes AS (
    SELECT email, sensorreadingtime - timestamp_ AS difference, count(*) AS support
    FROM (SELECT DISTINCT serialnumber, sensorreadingtime FROM step_trainer_landing)
    JOIN customers_curated USING (serialnumber)
    JOIN (SELECT DISTINCT user_, timestamp_ FROM accelerometer_landing)
        ON user_ = email AND abs(sensorreadingtime - timestamp_) <= 1000
    GROUP BY ALL
), offsets AS (
    SELECT email, first(difference ORDER BY support DESC, abs(difference), difference) AS offset_ms
    FROM votes
    GROUP BY email
    HAVING max(support) >= 10 AND 100 * max(support) >= 2 * sum(support)
), shifted AS (
    SELECT serialnumber, timestamp_ + coalesce(offset_ms, 0) AS sensorreadingtime, timestamp_, user_, x, y, z
    FROM accelerometer_landing
    JOIN customers_curated ON user_ = email
    LEFT JOIN offsets USING (email)
)
SELECT sensorreadingtime, serialnumber AS step_trainer_serialnumber, distancefromobject,
    timestamp_ AS accelerometer_timestamp, user_ AS accelerometer_user, x, y, z,
    sensorreadingtime - timestamp_ AS offset_ms
FROM step_trainer_landing JOIN shifted USING (serialnumber, sensorreadingtime)
