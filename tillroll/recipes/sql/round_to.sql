SELECT round(revenue, -1)::DOUBLE AS value_band, count(*) AS invoice_count
FROM (SELECT sum(line_revenue) AS revenue FROM invoice_lines JOIN invoices USING (invoice_no) GROUP BY invoice_no)
GROUP BY ALL
