WITH samples AS (
    SELECT serialnumber, sensorreadingtime, min(distancefromobject) AS distance
    FROM step_trainer_trusted
    WHERE sensorreadingtime IS NOT NULL AND distancefromobject BETWEEN 0 AND 4000
    GROUP BY ALL
), steps AS (
    FROM samples
    WHERE distance NOT BETWEEN 250 AND 350
    WINDOW in_time AS (PARTITION BY serialnumber ORDER BY sensorreadingtime)
    QUALIFY distance < 250 AND lag(distance) OVER in_time > 350
        AND sensorreadingtime - lag(sensorreadingtime) OVER in_time <= 5000
)
SELECT serialnumber, epoch_ms(sensorreadingtime)::DATE AS reading_day, count(*) AS sample_count,
    count(steps.distance) AS step_count
FROM samples LEFT JOIN steps USING (serialnumber, sensorreadingtime)
GROUP BY ALL
