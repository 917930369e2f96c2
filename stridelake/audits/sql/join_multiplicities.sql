WITH left_rows AS (
    SELECT 'motion_customer' AS join_name, (SELECT count(*) FROM customer_trusted WHERE email = user_) AS partners
    FROM accelerometer_landing
    UNION ALL
    SELECT 'customer_motion', (SELECT count(*) FROM accelerometer_trusted WHERE user_ = email)
    FROM customer_trusted
    UNION ALL
    SELECT 'device_customer', (SELECT count(*) FROM customers_curated WHERE serialnumber = device.serialnumber)
    FROM step_trainer_landing AS device
    UNION ALL
    SELECT 'device_owner', (SELECT count(*) FROM customers_curated WHERE serialnumber = device.serialnumber)
    FROM step_trainer_trusted AS device
    UNION ALL
    SELECT 'owner_motion',
        (SELECT count(*) FROM accelerometer_trusted WHERE user_ = email AND timestamp_ = sensorreadingtime)
    FROM step_trainer_trusted JOIN customers_curated USING (serialnumber)
), right_sides AS (
    SELECT 'motion_customer' AS join_name, count(*) AS right_rows FROM customer_trusted
    UNION ALL SELECT unnest(['customer_motion', 'owner_motion']), count(*) FROM accelerometer_trusted
    UNION ALL SELECT unnest(['device_customer', 'device_owner']), count(*) FROM customers_curated
)
SELECT join_name, count(partners) AS left_rows, right_rows, coalesce(sum(partners), 0)::BIGINT AS output_rows,
    count(*) FILTER (WHERE partners = 0) AS unmatched_left_rows, coalesce(max(partners), 0) AS max_fanout
FROM right_sides LEFT JOIN left_rows USING (join_name)
GROUP BY join_name, right_rows
