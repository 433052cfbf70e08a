SELECT invoice_no, customer_id, strftime(invoice_date, '%Y-%m-%d %H:%M') AS invoice_date, is_cancelled
FROM {{first_lines}}
