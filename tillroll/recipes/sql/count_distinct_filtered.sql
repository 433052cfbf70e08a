SELECT strftime(invoice_date, '%Y-%m') AS month,
       count(DISTINCT customer_id) FILTER (is_cancelled = 1) AS cancelling_customers
FROM invoices
WHERE customer_id <> -1
GROUP BY ALL
