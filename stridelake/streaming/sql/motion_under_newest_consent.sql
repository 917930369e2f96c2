WITH newest AS (
    FROM (FROM customer_landing UNION ALL FROM customer_refresh)
    QUALIFY rank() OVER (PARTITION BY email ORDER BY lastupdatedate DESC NULLS LAST) = 1
)
SELECT timestamp_, user_, x, y, z
FROM accelerometer_landing
WHERE user_ IN (SELECT email FROM newest GROUP BY email HAVING bool_and(sharewithresearchasofdate IS NOT NULL))
