SELECT customer_id, (2000 * count_if(is_cancelled = 1) + count(*)) // (2 * count(*)) / 10 AS cancelled_pct
FROM invoices
GROUP BY customer_id
