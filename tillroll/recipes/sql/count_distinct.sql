SELECT stock_code, count(DISTINCT invoice_no) AS invoice_count FROM invoice_lines GROUP BY stock_code
