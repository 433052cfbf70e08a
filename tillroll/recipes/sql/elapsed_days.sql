SELECT invoice_no, date_diff('second', invoice_date, max(invoice_date) OVER ()) // 86400 AS age_days
FROM invoices
