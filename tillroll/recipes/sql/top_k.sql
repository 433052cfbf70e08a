SELECT * REPLACE (unit_price::DOUBLE AS unit_price, line_revenue::DOUBLE AS line_revenue)
FROM invoice_lines
QUALIFY row_number() OVER (ORDER BY line_revenue DESC, invoice_line_id) <= 25
