SELECT * FROM customers WHERE customer_id IN (SELECT customer_id FROM {{identified_orders}})
