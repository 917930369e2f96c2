SELECT feed, key_value, (sum(count(*)) OVER (PARTITION BY feed))::BIGINT AS feed_rows, count(*) AS estimated_rows
FROM (
    SELECT 'accelerometer' AS feed, user_ AS key_value FROM accelerometer_landing
    UNION ALL SELECT 'step_trainer', serialnumber FROM step_trainer_landing
)
WHERE key_value IS NOT NULL
GROUP BY feed, key_value
QUALIFY estimated_rows * 100 >= feed_rows
