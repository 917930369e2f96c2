WITH marked AS (
    SELECT serialnumber, sensorreadingtime AS instant, distancefromobject,
        coalesce(instant - lag(instant) OVER (PARTITION BY serialnumber ORDER BY instant) > 60000, true) AS opens
    FROM step_trainer_landing
    WHERE serialnumber IS NOT NULL AND landedat - sensorreadingtime <= 86400000
), numbered AS (
    SELECT *, count(*) FILTER (WHERE opens) OVER (PARTITION BY serialnumber ORDER BY instant) AS number FROM marked
)
SELECT serialnumber, min(instant) AS session_start, max(instant) AS session_end, count(*) AS reading_count,
    min(distancefromobject) AS min_distance, max(distancefromobject) AS max_distance
FROM numbered
GROUP BY serialnumber, number
