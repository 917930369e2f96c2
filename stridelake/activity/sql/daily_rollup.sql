SELECT ['user_day', 'user', 'day', 'total'][grouping(user_, reading_day) + 1] AS grain, user_, reading_day,
    count(*) AS reading_count, count(DISTINCT user_) AS user_count,
    count(DISTINCT (user_, date_trunc('minute', epoch_ms(timestamp_)))) AS active_minutes,
    avg(magnitude) AS mean_magnitude
FROM (SELECT *, epoch_ms(timestamp_)::DATE AS reading_day FROM trusted_readings WHERE timestamp_ IS NOT NULL)
GROUP BY CUBE (user_, reading_day)
HAVING reading_count > 0
