SELECT serialnumber, sensorreadingtime, count(*) AS holder_count, count(user_) AS candidate_count,
    CASE candidate_count WHEN 0 THEN 'none' WHEN 1 THEN 'resolved' ELSE 'ambiguous' END AS owner_status,
    CASE candidate_count WHEN 1 THEN min(user_) END AS owner_email
FROM (SELECT DISTINCT serialnumber, sensorreadingtime FROM step_trainer_landing WHERE sensorreadingtime IS NOT NULL)
JOIN customers_curated USING (serialnumber)
LEFT JOIN (SELECT DISTINCT user_, timestamp_ FROM accelerometer_landing)
    ON user_ = email AND timestamp_ = sensorreadingtime
GROUP BY serialnumber, sensorreadingtime
HAVING holder_count > 1
