SELECT country, count(*) AS total_invoices, count_if(is_cancelled = 1)::BIGINT AS cancelled_invoices,
       (2000 * cancelled_invoices + total_invoices) // (2 * total_invoices) / 10 AS cancellation_rate_pct,
       (SELECT (2000 * count_if(is_cancelled = 1) + count(*)) // nullif(2 * count(*), 0) / 10 FROM invoices)
           AS overall_cancellation_rate_pct
FROM customers JOIN invoices USING (customer_id)
GROUP BY country
HAVING total_invoices >= 10
