SELECT table_name, split_part(table_name, '_', -1) AS zone_name, row_count, distinct_rows, distinct_keys
FROM (
    SELECT 'customer_landing', count(*), count(DISTINCT t), count(DISTINCT email)
    FROM (SELECT * EXCLUDE (landedat) FROM customer_landing) t
    UNION ALL SELECT 'accelerometer_landing', count(*), count(DISTINCT t), count(DISTINCT user_)
    FROM (SELECT * EXCLUDE (landedat) FROM accelerometer_landing) t
    UNION ALL SELECT 'step_trainer_landing', count(*), count(DISTINCT t), count(DISTINCT serialnumber)
    FROM (SELECT * EXCLUDE (landedat) FROM step_trainer_landing) t
    UNION ALL SELECT 'customer_trusted', count(*), count(DISTINCT t), count(DISTINCT email)
    FROM customer_trusted t
    UNION ALL SELECT 'accelerometer_trusted', count(*), count(DISTINCT t), count(DISTINCT user_)
    FROM accelerometer_trusted t
    UNION ALL SELECT 'customers_curated', count(*), count(DISTINCT t), count(DISTINCT email)
    FROM customers_curated t
    UNION ALL SELECT 'step_trainer_trusted', count(*), count(DISTINCT t), count(DISTINCT serialnumber)
    FROM step_trainer_trusted t
    UNION ALL SELECT 'machine_learning_curated', count(*), count(DISTINCT t), count(DISTINCT accelerometer_user)
    FROM machine_learning_curated t
) AS counted (table_name, row_count, distinct_rows, distinct_keys)
