-- Each successful dark-store order up to the run date, once.
SELECT DISTINCT ON (order_id) *, order_created_date_lt::DATE AS order_date
FROM customer_orders
WHERE is_dark_store AND is_successful AND order_created_date_lt::DATE <= DATE '2026-04-20'
