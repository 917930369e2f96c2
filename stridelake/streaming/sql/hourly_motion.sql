SELECT user_, timestamp_ - (timestamp_ % 3600000 + 3600000) % 3600000 AS hour_start, count(*) AS reading_count,
    avg(magnitude) AS mean_magnitude, max(magnitude) AS peak_magnitude
FROM trusted_readings
WHERE landedat - timestamp_ <= 86400000
GROUP BY ALL
