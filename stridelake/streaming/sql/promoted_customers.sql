SELECT *, (SELECT min(landedat) FROM accelerometer_landing WHERE user_ = email) AS first_landedat
FROM customers_curated
