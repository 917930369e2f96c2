WITH cells AS (
    SELECT 'customer_landing' AS table_name, *
    FROM (SELECT COLUMNS(* EXCLUDE (landedat))::VARCHAR FROM customer_landing)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'accelerometer_landing', *
    FROM (SELECT COLUMNS(* EXCLUDE (landedat))::VARCHAR FROM accelerometer_landing)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'step_trainer_landing', *
    FROM (SELECT COLUMNS(* EXCLUDE (landedat))::VARCHAR FROM step_trainer_landing)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
), source_columns AS (
    SELECT 'customer_landing' AS table_name, column_name, column_type FROM (DESCRIBE FROM customer_landing)
    UNION ALL SELECT 'accelerometer_landing', column_name, column_type FROM (DESCRIBE FROM accelerometer_landing)
    UNION ALL SELECT 'step_trainer_landing', column_name, column_type FROM (DESCRIBE FROM step_trainer_landing)
), measured AS (
    SELECT table_name, column_name, cells.table_name IS NOT NULL AS is_row,
        CASE WHEN column_type = 'DOUBLE' AND cell IN ('-0.0', '-nan') THEN cell[2:] ELSE cell END AS cell,
        CASE WHEN column_type = 'VARCHAR' THEN length(cell) ELSE try_cast(cell AS DOUBLE) END AS size
    FROM source_columns LEFT JOIN cells USING (table_name, column_name)
    WHERE column_name <> 'landedat'
)
SELECT table_name, column_name, count(*) FILTER (WHERE is_row) AS row_count, row_count - count(cell) AS null_count,
    count(DISTINCT cell) AS distinct_count,
    min(size) FILTER (WHERE isfinite(size)) AS min_value, max(size) FILTER (WHERE isfinite(size)) AS max_value
FROM measured
GROUP BY table_name, column_name
