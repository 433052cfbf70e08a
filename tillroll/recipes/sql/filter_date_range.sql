SELECT * REPLACE (strftime(invoice_date, '%Y-%m-%d %H:%M') AS invoice_date)
FROM invoices
WHERE year(invoice_date) = 2023 AND quarter(invoice_date) = 4
