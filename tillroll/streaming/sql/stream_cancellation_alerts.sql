SELECT country, (monday - days_back)::TEXT AS window_start, count(*) AS total_invoices,
       count(*) FILTER (is_cancelled = 1) AS cancelled_invoices,
       (2000 * cancelled_invoices + total_invoices) // (2 * total_invoices) / 10 AS cancellation_rate_pct
FROM (SELECT *, date_trunc('week', invoice_date)::DATE AS monday, unnest([0, 7, 14, 21]) AS days_back FROM invoices)
JOIN customers USING (customer_id)
GROUP BY 1, 2
HAVING total_invoices >= 10 AND cancelled_invoices > 0.08 * total_invoices
