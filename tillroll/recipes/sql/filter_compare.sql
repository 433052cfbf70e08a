SELECT * REPLACE (unit_price::DOUBLE AS unit_price, line_revenue::DOUBLE AS line_revenue)
FROM invoice_lines
WHERE quantity > 0 AND unit_price <= 0
