SELECT * EXCLUDE (magnitude) FROM trusted_readings WHERE timestamp_ IS NULL OR landedat - timestamp_ > 86400000
