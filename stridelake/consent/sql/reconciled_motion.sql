SELECT timestamp_, user_, x, y, z, NOT EXISTS (FROM customer_trusted WHERE email = user_) AS backfilled
FROM accelerometer_landing
WHERE user_ IN (SELECT email FROM customer_refresh WHERE sharewithresearchasofdate IS NOT NULL)
