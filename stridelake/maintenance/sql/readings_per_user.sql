SELECT user_, count(*) AS reading_count, min(timestamp_) AS first_timestamp, max(timestamp_) AS last_timestamp
FROM accelerometer_trusted
GROUP BY user_
