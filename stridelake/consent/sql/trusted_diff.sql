WITH refreshed AS (
    SELECT * EXCLUDE (landedat)
    FROM customer_refresh
    WHERE sharewithresearchasofdate IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY email
        ORDER BY registrationdate NULLS FIRST, serialnumber NULLS FIRST, customername NULLS FIRST,
            phone NULLS FIRST, birthday NULLS FIRST, lastupdatedate NULLS FIRST, sharewithresearchasofdate,
            sharewithpublicasofdate NULLS FIRST, sharewithfriendsasofdate NULLS FIRST
    ) = 1
), compared AS (
    SELECT coalesce(o.email, n.email) AS email,
        CASE
            WHEN o.email IS NULL AND n.email IN (SELECT email FROM customer_landing) THEN 'granted'
            WHEN o.email IS NULL THEN 'added'
            WHEN n.email IS NULL AND o.email IN (SELECT email FROM customer_refresh) THEN 'withdrawn'
            WHEN n.email IS NULL THEN 'closed'
            ELSE 'updated'
        END AS change_type,
        o.serialnumber AS old_serialnumber,
        n.serialnumber AS new_serialnumber,
        concat_ws(
            ',',
            CASE WHEN o.birthday IS DISTINCT FROM n.birthday THEN 'birthday' END,
            CASE WHEN o.customername IS DISTINCT FROM n.customername THEN 'customername' END,
            CASE WHEN o.lastupdatedate IS DISTINCT FROM n.lastupdatedate THEN 'lastupdatedate' END,
            CASE WHEN o.phone IS DISTINCT FROM n.phone THEN 'phone' END,
            CASE WHEN o.registrationdate IS DISTINCT FROM n.registrationdate THEN 'registrationdate' END,
            CASE WHEN o.serialnumber IS DISTINCT FROM n.serialnumber THEN 'serialnumber' END,
            CASE WHEN o.sharewithfriendsasofdate IS DISTINCT FROM n.sharewithfriendsasofdate
                THEN 'sharewithfriendsasofdate' END,
            CASE WHEN o.sharewithpublicasofdate IS DISTINCT FROM n.sharewithpublicasofdate
                THEN 'sharewithpublicasofdate' END,
            CASE WHEN o.sharewithresearchasofdate IS DISTINCT FROM n.sharewithresearchasofdate
                THEN 'sharewithresearchasofdate' END
        ) AS differing
    FROM customer_trusted o FULL JOIN refreshed n ON o.email = n.email
)
SELECT * EXCLUDE (differing), CASE WHEN change_type = 'updated' THEN differing END AS changed_columns
FROM compared
WHERE email IS NOT NULL AND differing <> ''
