WITH days AS (SELECT user_, epoch_ms(timestamp_)::DATE AS day FROM accelerometer_trusted)
SELECT day AS reading_day, count(*) AS reading_count, count(DISTINCT user_) AS daily_users,
    (SELECT count(DISTINCT user_) FROM days AS week WHERE days.day - week.day BETWEEN 0 AND 6) AS weekly_users
FROM days
WHERE day IS NOT NULL
GROUP BY day
