SELECT customer_id, country, sum(line_revenue)::DOUBLE AS lifetime_revenue
FROM customers LEFT JOIN invoices USING (customer_id) LEFT JOIN invoice_lines USING (invoice_no)
GROUP BY ALL
