SELECT invoice_line_id, invoice_no, description, line_revenue::DOUBLE AS line_revenue
FROM invoice_lines JOIN products USING (stock_code)
WHERE is_product = 0
