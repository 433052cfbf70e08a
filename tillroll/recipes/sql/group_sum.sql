SELECT stock_code, sum(quantity)::BIGINT AS net_units, sum(line_revenue)::DOUBLE AS net_revenue
FROM invoice_lines
GROUP BY stock_code
