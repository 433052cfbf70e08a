SELECT invoice_no, count(*) AS line_count FROM invoice_lines GROUP BY invoice_no
