-- The distinct products of each sale.
SELECT DISTINCT invoice_no, stock_code FROM {{product_lines}} WHERE is_cancelled = 0
