WITH newest AS (
    FROM customer_landing
    QUALIFY row_number() OVER (
        PARTITION BY email
        ORDER BY lastupdatedate DESC NULLS LAST, sharewithresearchasofdate IS NOT NULL, serialnumber NULLS FIRST
    ) = 1
)
SELECT t.email, t.serialnumber AS trusted_serialnumber, n.serialnumber AS newest_serialnumber,
    n.sharewithresearchasofdate IS NULL AS consent_withdrawn,
    t.serialnumber IS DISTINCT FROM n.serialnumber AS serial_changed,
    (SELECT count(*) FROM accelerometer_landing WHERE user_ = t.email) AS trusted_readings
FROM customer_trusted t JOIN newest n ON t.email = n.email
WHERE consent_withdrawn OR serial_changed
