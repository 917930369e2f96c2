WITH marked AS (
    SELECT *, coalesce(timestamp_ - lag(timestamp_) OVER (PARTITION BY user_ ORDER BY timestamp_) > 60000, true) AS opens
    FROM trusted_readings
    WHERE timestamp_ IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (WHERE opens) OVER (PARTITION BY user_ ORDER BY timestamp_) AS session_number FROM marked
)
SELECT user_, min(timestamp_) AS session_start, max(timestamp_) AS session_end, session_number,
    count(*) AS reading_count, avg(magnitude) AS mean_magnitude, max(magnitude) AS peak_magnitude
FROM numbered
GROUP BY user_, session_number
