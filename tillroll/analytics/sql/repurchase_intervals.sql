SELECT customer_id, count(*) AS order_days, avg(gap) AS mean_gap_days, median(gap) AS median_gap_days,
       max(gap) AS max_gap_days, (SELECT max(invoice_date)::DATE FROM invoices) - max(day) AS silent_days,
       (SELECT max(invoice_date)::DATE FROM invoices) - max(day) > 2 * median(gap) AS overdue
FROM (
    SELECT *, day - lag(day) OVER (PARTITION BY customer_id ORDER BY day) AS gap
    FROM (SELECT DISTINCT customer_id, day FROM {{identified_orders}})
)
GROUP BY customer_id
HAVING order_days >= 2
