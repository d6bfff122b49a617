SELECT * FROM market_customers
