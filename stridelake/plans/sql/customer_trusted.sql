SELECT * FROM customer_trusted
