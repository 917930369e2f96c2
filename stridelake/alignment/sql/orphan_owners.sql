WITH orphans AS (
    SELECT DISTINCT serialnumber, sensorreadingtime
    FROM step_trainer_landing ANTI JOIN customer_landing USING (serialnumber)
    WHERE serialnumber IS NOT NULL
), evidence AS (
    SELECT serialnumber, user_, count(DISTINCT timestamp_) AS shared,
        row_number() OVER (PARTITION BY serialnumber ORDER BY shared DESC, user_) AS place
    FROM orphans JOIN accelerometer_trusted ON timestamp_ = sensorreadingtime
    GROUP BY serialnumber, user_
)
SELECT serialnumber, device_times, best.user_ AS likely_email, coalesce(best.shared, 0) AS shared_times,
    coalesce(next_best.shared, 0) AS runner_up_times
FROM (SELECT serialnumber, count(sensorreadingtime) AS device_times FROM orphans GROUP BY ALL)
LEFT JOIN (FROM evidence WHERE place = 1) AS best USING (serialnumber)
LEFT JOIN (FROM evidence WHERE place = 2) AS next_best USING (serialnumber)
