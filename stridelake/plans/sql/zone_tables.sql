-- The five zone tables as inner joins over the landing tables. All other statements build on these names.
WITH customer_trusted AS NOT MATERIALIZED (
    SELECT * EXCLUDE (landedat)
    FROM customer_landing
    WHERE sharewithresearchasofdate IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY email
        ORDER BY registrationdate NULLS FIRST, serialnumber NULLS FIRST, customername NULLS FIRST,
            phone NULLS FIRST, birthday NULLS FIRST, lastupdatedate NULLS FIRST, sharewithresearchasofdate,
            sharewithpublicasofdate NULLS FIRST, sharewithfriendsasofdate NULLS FIRST
    ) = 1
), accelerometer_trusted AS NOT MATERIALIZED (
    SELECT timestamp_, user_, x, y, z FROM accelerometer_landing JOIN customer_trusted ON user_ = email
), customers_curated AS NOT MATERIALIZED (
    SELECT serialnumber, sharewithpublicasofdate, birthday, registrationdate, sharewithresearchasofdate,
        customername, email, lastupdatedate, phone, sharewithfriendsasofdate
    FROM customer_trusted
    WHERE email IN (SELECT user_ FROM accelerometer_trusted)
), step_trainer_trusted AS NOT MATERIALIZED (
    SELECT sensorreadingtime, serialnumber, distancefromobject
    FROM step_trainer_landing JOIN customers_curated USING (serialnumber)
), machine_learning_curated AS NOT MATERIALIZED (
    SELECT sensorreadingtime, serialnumber AS step_trainer_serialnumber, distancefromobject,
        timestamp_ AS accelerometer_timestamp, user_ AS accelerometer_user, x, y, z
    FROM step_trainer_trusted
    JOIN customers_curated USING (serialnumber)
    JOIN accelerometer_trusted ON user_ = email AND timestamp_ = sensorreadingtime
), trusted_readings AS NOT MATERIALIZED (
    -- accelerometer_trusted with each row's arrival and magnitude.
    SELECT *, CASE WHEN isfinite(x) AND isfinite(y) AND isfinite(z) THEN sqrt(x * x + y * y + z * z) END AS magnitude
    FROM accelerometer_landing
    WHERE user_ IN (SELECT email FROM customer_trusted)
), matches AS NOT MATERIALIZED (
    -- The training rows without the copies of shared serials, with their magnitude.
    SELECT sensorreadingtime, serialnumber AS step_trainer_serialnumber, distancefromobject,
        timestamp_ AS accelerometer_timestamp, user_ AS accelerometer_user, x, y, z, magnitude
    FROM step_trainer_landing
    JOIN customers_curated USING (serialnumber)
    JOIN trusted_readings ON user_ = email AND timestamp_ = sensorreadingtime
)
