SELECT strftime(invoice_date, '%Y-%m') AS month, count(*) AS invoice_count,
       count(*) FILTER (customer_id = -1) AS guest_invoices,
       count(*) FILTER (is_cancelled = 1) AS cancelled_invoices
FROM invoices
GROUP BY ALL
