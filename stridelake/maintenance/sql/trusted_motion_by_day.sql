SELECT *, epoch_ms(timestamp_)::DATE AS reading_day FROM accelerometer_trusted
