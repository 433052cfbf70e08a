SELECT invoice_line_id, line_revenue::DOUBLE AS line_revenue,
       (line_revenue - quantity * unit_price::DECIMAL(28, 4))::DOUBLE AS rounding_difference
FROM invoice_lines
