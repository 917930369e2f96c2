WITH first_load AS (
    SELECT * EXCLUDE (landedat)
    FROM customer_landing
    WHERE sharewithresearchasofdate IS NOT NULL AND landedat < 1710460800000
    QUALIFY row_number() OVER (
        PARTITION BY email
        ORDER BY registrationdate NULLS FIRST, serialnumber NULLS FIRST, customername NULLS FIRST,
            phone NULLS FIRST, birthday NULLS FIRST, lastupdatedate NULLS FIRST, sharewithresearchasofdate,
            sharewithpublicasofdate NULLS FIRST, sharewithfriendsasofdate NULLS FIRST
    ) = 1
)
SELECT *, 'unchanged' AS merge_action FROM (FROM customer_trusted INTERSECT FROM first_load)
UNION ALL
SELECT *,
    CASE WHEN EXISTS (FROM first_load WHERE email IS NOT DISTINCT FROM fresh.email) THEN 'updated' ELSE 'inserted' END
FROM (FROM customer_trusted EXCEPT FROM first_load) AS fresh
