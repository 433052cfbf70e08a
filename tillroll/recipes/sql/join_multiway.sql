SELECT invoice_line_id, strftime(invoice_date, '%Y-%m-%d %H:%M') AS invoice_date, country, description,
       line_revenue::DOUBLE AS line_revenue
FROM invoice_lines NATURAL JOIN invoices NATURAL JOIN customers NATURAL JOIN products
