"""Data quality reports for the lake's tables, keys, joins and feed deliveries."""
