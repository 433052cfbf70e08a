SELECT invoice_no, stock_code, count(*) AS line_count FROM invoice_lines GROUP BY ALL HAVING line_count > 1
