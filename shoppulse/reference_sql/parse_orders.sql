WITH {{orders}}
SELECT * FROM orders
