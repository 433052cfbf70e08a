SELECT invoice_no, customer_id, strftime(invoice_date, '%Y-%m-%d %H:%M') AS invoice_date, is_cancelled,
       count(line_revenue) AS line_count, coalesce(sum(line_revenue), 0)::DOUBLE AS invoice_value
FROM invoices LEFT JOIN invoice_lines USING (invoice_no)
GROUP BY ALL
