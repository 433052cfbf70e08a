SELECT strftime(invoice_date, '%Y-%m') AS month, invoice_no, order_value::DOUBLE AS order_value,
       rank() OVER (PARTITION BY month ORDER BY order_value DESC) AS place
FROM {{order_values}}
QUALIFY place <= 3
