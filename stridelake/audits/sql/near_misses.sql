WITH readings AS (
    SELECT 'accelerometer' AS feed, user_ AS reading_key, count(*) AS reading_count
    FROM accelerometer_landing GROUP BY user_
    UNION ALL SELECT 'step_trainer', serialnumber, count(*) FROM step_trainer_landing GROUP BY serialnumber
), listed AS (
    SELECT 'accelerometer' AS feed, email AS customer_key, count(sharewithresearchasofdate) > 0 AS consenting
    FROM customer_landing GROUP BY email
    UNION ALL SELECT 'step_trainer', serialnumber, count(sharewithresearchasofdate) > 0
    FROM customer_landing GROUP BY serialnumber
)
SELECT feed, reading_key, customer_key, reading_count, consenting
FROM readings JOIN listed USING (feed)
WHERE translate(trim(reading_key, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
        = translate(trim(customer_key, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
    AND NOT EXISTS (FROM listed AS same WHERE same.feed = readings.feed AND same.customer_key = reading_key)
