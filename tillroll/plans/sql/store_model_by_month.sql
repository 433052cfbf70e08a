SELECT coalesce(strftime(invoice_date, '%Y-%m'), 'unknown') AS month,
       count(DISTINCT invoices.invoice_no) AS invoice_count,
       count(invoice_line_id) AS line_count,
       coalesce(sum(line_revenue), 0)::DOUBLE AS revenue
FROM invoices FULL JOIN invoice_lines USING (invoice_no)
GROUP BY ALL
