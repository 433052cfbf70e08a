SELECT day::TEXT AS invoice_day, count(*) AS invoice_count,
       (sum(count(*)) OVER (ORDER BY day))::BIGINT AS invoices_so_far
FROM (SELECT invoice_date::DATE AS day FROM invoices)
GROUP BY day
