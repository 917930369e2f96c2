SELECT user_, timestamp_, x, y, z, landedat
FROM trusted_readings
WHERE timestamp_ IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY user_, timestamp_ ORDER BY landedat, x NULLS FIRST, y NULLS FIRST, z NULLS FIRST
) = 1
