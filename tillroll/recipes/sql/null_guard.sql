SELECT stock_code, sum(line_revenue)::DOUBLE / nullif(sum(quantity), 0) AS revenue_per_unit
FROM invoice_lines
GROUP BY stock_code
