SELECT invoice_no, strftime(invoice_date, '%Y-%m') AS month, strftime(invoice_date, '%Y-%m-%d %H:%M') AS minute
FROM invoices
