WITH samples AS (
    SELECT serialnumber, sensorreadingtime AS instant, min(distancefromobject) AS distancefromobject
    FROM step_trainer_landing
    WHERE serialnumber IS NOT NULL AND sensorreadingtime IS NOT NULL AND distancefromobject IS NOT NULL
    GROUP BY ALL
), marked AS (
    SELECT *, lag(distancefromobject) OVER in_time IS DISTINCT FROM distancefromobject
        OR instant - lag(instant) OVER in_time > 60000 AS opens
    FROM samples
    WINDOW in_time AS (PARTITION BY serialnumber ORDER BY instant)
), numbered AS (
    SELECT *, count(*) FILTER (WHERE opens) OVER (PARTITION BY serialnumber ORDER BY instant) AS run FROM marked
)
SELECT serialnumber, min(instant) AS run_start, max(instant) AS run_end, distancefromobject, count(*) AS sample_count
FROM numbered
GROUP BY serialnumber, run, distancefromobject
HAVING sample_count >= 10
