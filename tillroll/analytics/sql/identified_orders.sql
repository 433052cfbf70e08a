-- Uncancelled invoices of identified customers, with their day and month.
SELECT *, invoice_date::DATE AS day, date_trunc('month', invoice_date)::DATE AS month
FROM invoices
WHERE is_cancelled = 0 AND customer_id <> -1
