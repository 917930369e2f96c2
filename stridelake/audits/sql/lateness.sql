WITH readings AS (
    SELECT *, epoch_ms(landedat)::DATE AS landed_day, landedat - reading_time AS delay
    FROM (
        SELECT 'accelerometer' AS feed, user_ AS key_value, timestamp_ AS reading_time, landedat
        FROM accelerometer_landing
        UNION ALL SELECT 'step_trainer', serialnumber, sensorreadingtime, landedat FROM step_trainer_landing
    )
    WHERE key_value IS NOT NULL AND reading_time IS NOT NULL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY feed, landed_day ORDER BY delay) AS place,
        count(*) OVER (PARTITION BY feed, landed_day) AS n,
        max(reading_time) OVER (
            PARTITION BY feed, key_value ORDER BY landedat RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS seen
    FROM readings
)
SELECT feed, landed_day, count(*) AS reading_count,
    min(delay) FILTER (WHERE place * 2 >= n) AS p50_delay_ms,
    min(delay) FILTER (WHERE place * 100 >= n * 99) AS p99_delay_ms,
    max(delay) AS max_delay_ms,
    count(*) FILTER (WHERE seen > reading_time) AS out_of_order_count
FROM ranked
GROUP BY feed, landed_day
