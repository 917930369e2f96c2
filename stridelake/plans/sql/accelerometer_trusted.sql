SELECT * FROM accelerometer_trusted
