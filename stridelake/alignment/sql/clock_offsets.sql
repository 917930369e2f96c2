WITH votes AS (
    SELECT email, serialnumber, sensorreadingtime - timestamp_ AS offset_ms, count(*) AS support
    FROM customers_curated
    JOIN (SELECT DISTINCT serialnumber, sensorreadingtime FROM step_trainer_landing) USING (serialnumber)
    JOIN (SELECT DISTINCT user_, timestamp_ FROM accelerometer_landing)
        ON user_ = email AND timestamp_ BETWEEN sensorreadingtime - 1000 AND sensorreadingtime + 1000
    GROUP BY ALL
)
SELECT email, serialnumber, (sum(support) OVER (PARTITION BY email))::BIGINT AS pair_count, offset_ms, support
FROM votes
QUALIFY row_number() OVER (PARTITION BY email ORDER BY support DESC, abs(offset_ms), offset_ms) = 1
