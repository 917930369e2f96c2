SELECT 'customer_trusted' AS table_name, 1 AS stage, 1 AS finished_in_attempt, count(*) AS row_count
FROM customer_trusted
UNION ALL SELECT 'accelerometer_trusted', 2, 1, count(*) FROM accelerometer_trusted
UNION ALL SELECT 'customers_curated', 3, 1, count(*) FROM customers_curated
UNION ALL SELECT 'step_trainer_trusted', 4, 2, count(*) FROM step_trainer_trusted
UNION ALL SELECT 'machine_learning_curated', 5, 2, count(*) FROM machine_learning_curated
