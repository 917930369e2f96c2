SELECT timestamp_, user_, x, y, z, consent_from
FROM accelerometer_landing
JOIN (SELECT email, min(sharewithresearchasofdate) AS consent_from FROM customer_landing GROUP BY email)
    ON email = user_ AND timestamp_ >= consent_from
