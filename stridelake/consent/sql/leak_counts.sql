WITH audited AS (
    SELECT 'customer_trusted' AS table_name, email, NULL AS serialnumber FROM customer_trusted
    UNION ALL SELECT 'accelerometer_trusted', user_, NULL FROM accelerometer_trusted
    UNION ALL SELECT 'customers_curated', email, NULL FROM customers_curated
    UNION ALL SELECT 'step_trainer_trusted', NULL, serialnumber FROM step_trainer_trusted
    UNION ALL SELECT 'machine_learning_curated', accelerometer_user, NULL FROM machine_learning_curated
), consenting AS (
    FROM (
        SELECT 'customer_landing' AS basis, * FROM customer_landing
        UNION ALL SELECT 'customer_refresh', * FROM customer_refresh
    )
    WHERE sharewithresearchasofdate IS NOT NULL
), audits AS (
    SELECT table_name, unnest(['customer_landing', 'customer_refresh']) AS basis
    FROM unnest([
        'customer_trusted', 'accelerometer_trusted', 'customers_curated', 'step_trainer_trusted',
        'machine_learning_curated'
    ]) AS zone (table_name)
), judged AS (
    SELECT table_name, basis, coalesce(email, serialnumber) AS key_value,
        key_value IS NOT NULL
        AND NOT EXISTS (FROM consenting c WHERE c.basis = audits.basis AND c.email = audited.email)
        AND NOT EXISTS (FROM consenting c WHERE c.basis = audits.basis AND c.serialnumber = audited.serialnumber)
        AS leaks
    FROM audits JOIN audited USING (table_name)
)
SELECT table_name, basis, count(leaks) AS total_rows, count(*) FILTER (WHERE leaks) AS leaked_rows,
    count(DISTINCT key_value) FILTER (WHERE leaks) AS leaked_keys
FROM audits LEFT JOIN judged USING (table_name, basis)
GROUP BY ALL
