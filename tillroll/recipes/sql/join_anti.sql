SELECT stock_code, description FROM products WHERE stock_code NOT IN (SELECT stock_code FROM invoice_lines)
