SELECT invoice_no, order_value::DOUBLE AS order_value, ntile(5) OVER (ORDER BY order_value, invoice_no) AS quintile
FROM {{order_values}}
