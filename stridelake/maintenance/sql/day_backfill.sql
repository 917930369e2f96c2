SELECT epoch_ms(timestamp_)::DATE AS reading_day,
    count(*) FILTER (WHERE landedat < 1710460800000) AS rows_before,
    count(*) FILTER (WHERE landedat >= 1710460800000) AS rows_added,
    count(*) AS rows_after
FROM trusted_readings
GROUP BY reading_day
