SELECT * FROM gold_customers
