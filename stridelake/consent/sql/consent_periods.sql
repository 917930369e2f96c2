WITH turns AS (
    SELECT email, lastupdatedate AS valid_from, bool_and(sharewithresearchasofdate IS NOT NULL) AS consenting
    FROM (FROM customer_landing UNION ALL FROM customer_refresh)
    WHERE email IS NOT NULL AND lastupdatedate IS NOT NULL
    GROUP BY email, lastupdatedate
    QUALIFY consenting IS DISTINCT FROM lag(consenting) OVER (PARTITION BY email ORDER BY lastupdatedate)
)
SELECT email, valid_from, lead(valid_from) OVER (PARTITION BY email ORDER BY valid_from) AS valid_to, consenting
FROM turns
