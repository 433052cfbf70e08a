SELECT * REPLACE (strftime(invoice_date, '%Y-%m-%d %H:%M') AS invoice_date)
FROM (SELECT *, 'invoices' AS source FROM invoices UNION ALL SELECT *, 'staged_invoices' FROM staged_invoices)
