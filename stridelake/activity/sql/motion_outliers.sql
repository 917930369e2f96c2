SELECT timestamp_, user_, x, y, z, magnitude,
    (magnitude - avg(magnitude) OVER own) / stddev_pop(magnitude) OVER own AS z_score
FROM trusted_readings
WHERE magnitude IS NOT NULL
WINDOW own AS (PARTITION BY user_)
QUALIFY min(magnitude) OVER own < max(magnitude) OVER own AND abs(z_score) > 3.5
