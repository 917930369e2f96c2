SELECT user_, timestamp_ - (timestamp_ % 10000 + 10000) % 10000 AS window_start,
    avg(x) AS mean_x, avg(y) AS mean_y, avg(z) AS mean_z
FROM trusted_readings
WHERE timestamp_ IS NOT NULL AND magnitude IS NOT NULL
GROUP BY ALL
HAVING count(*) >= 10
