WITH cells AS (
    SELECT 'customer_trusted' AS table_name, count(*) AS row_count, list_value(
        {name: 'customername', kind: 'string', filled: count(customername)}, ('email', 'string', count(email)),
        ('phone', 'string', count(phone)), ('birthday', 'string', count(birthday)),
        ('serialnumber', 'string', count(serialnumber)), ('registrationdate', 'bigint', count(registrationdate)),
        ('lastupdatedate', 'bigint', count(lastupdatedate)),
        ('sharewithresearchasofdate', 'bigint', count(sharewithresearchasofdate)),
        ('sharewithpublicasofdate', 'bigint', count(sharewithpublicasofdate)),
        ('sharewithfriendsasofdate', 'bigint', count(sharewithfriendsasofdate))
    ) AS pinned
    FROM customer_trusted
    UNION ALL
    SELECT 'accelerometer_trusted', count(*), list_value(
        ('timestamp_', 'bigint', count(timestamp_)), ('user_', 'string', count(user_)),
        ('x', 'double', count(x)), ('y', 'double', count(y)), ('z', 'double', count(z))
    )
    FROM accelerometer_trusted
    UNION ALL
    SELECT 'customers_curated', count(*), list_value(
        ('serialnumber', 'string', count(serialnumber)),
        ('sharewithpublicasofdate', 'bigint', count(sharewithpublicasofdate)),
        ('birthday', 'string', count(birthday)), ('registrationdate', 'bigint', count(registrationdate)),
        ('sharewithresearchasofdate', 'bigint', count(sharewithresearchasofdate)),
        ('customername', 'string', count(customername)), ('email', 'string', count(email)),
        ('lastupdatedate', 'bigint', count(lastupdatedate)), ('phone', 'string', count(phone)),
        ('sharewithfriendsasofdate', 'bigint', count(sharewithfriendsasofdate))
    )
    FROM customers_curated
    UNION ALL
    SELECT 'step_trainer_trusted', count(*), list_value(
        ('sensorreadingtime', 'bigint', count(sensorreadingtime)), ('serialnumber', 'string', count(serialnumber)),
        ('distancefromobject', 'int', count(distancefromobject))
    )
    FROM step_trainer_trusted
    UNION ALL
    SELECT 'machine_learning_curated', count(*), list_value(
        ('sensorreadingtime', 'bigint', count(sensorreadingtime)),
        ('step_trainer_serialnumber', 'string', count(step_trainer_serialnumber)),
        ('distancefromobject', 'int', count(distancefromobject)),
        ('accelerometer_timestamp', 'bigint', count(accelerometer_timestamp)),
        ('accelerometer_user', 'string', count(accelerometer_user)),
        ('x', 'double', count(x)), ('y', 'double', count(y)), ('z', 'double', count(z))
    )
    FROM machine_learning_curated
), listed AS (
    SELECT table_name, row_count, unnest(pinned) AS field, generate_subscripts(pinned, 1) AS ordinal FROM cells
)
SELECT table_name, field.name AS column_name, ordinal::INTEGER AS ordinal, field.kind AS data_type,
    row_count - field.filled AS null_count, row_count > 0 AND field.filled = 0 AS all_null
FROM listed
