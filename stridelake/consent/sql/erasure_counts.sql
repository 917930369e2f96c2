WITH closed_emails AS (
    SELECT email FROM customer_landing WHERE email IS NOT NULL EXCEPT SELECT email FROM customer_refresh
), closed_serials AS (
    SELECT serialnumber FROM customer_landing
    EXCEPT SELECT serialnumber FROM customer_landing ANTI JOIN closed_emails USING (email)
), stored AS (
    SELECT 'customer_landing' AS table_name, count(*) AS rows_before,
        count(*) FILTER (WHERE email IN (FROM closed_emails)) AS rows_deleted
    FROM customer_landing
    UNION ALL
    SELECT 'accelerometer_landing', count(*), count(*) FILTER (WHERE user_ IN (FROM closed_emails))
    FROM accelerometer_landing
    UNION ALL
    SELECT 'step_trainer_landing', count(*), count(*) FILTER (WHERE serialnumber IN (FROM closed_serials))
    FROM step_trainer_landing
    UNION ALL
    SELECT 'step_labels', count(*), count(*) FILTER (WHERE user_ IN (FROM closed_emails))
    FROM step_labels
    UNION ALL
    SELECT 'customer_trusted', count(*), count(*) FILTER (WHERE email IN (FROM closed_emails))
    FROM customer_trusted
    UNION ALL
    SELECT 'accelerometer_trusted', count(*), count(*) FILTER (WHERE user_ IN (FROM closed_emails))
    FROM accelerometer_trusted
    UNION ALL
    SELECT 'customers_curated', count(*), count(*) FILTER (WHERE email IN (FROM closed_emails))
    FROM customers_curated
    UNION ALL
    SELECT 'step_trainer_trusted', count(*), count(*) FILTER (WHERE serialnumber IN (FROM closed_serials))
    FROM step_trainer_trusted
    UNION ALL
    SELECT 'machine_learning_curated', count(*), count(*) FILTER (WHERE accelerometer_user IN (FROM closed_emails))
    FROM machine_learning_curated
)
SELECT *, rows_before - rows_deleted AS rows_after FROM stored
