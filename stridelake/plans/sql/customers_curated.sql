SELECT * FROM customers_curated
