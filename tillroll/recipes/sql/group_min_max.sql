SELECT stock_code, min(unit_price)::DOUBLE AS lowest_price, max(unit_price)::DOUBLE AS highest_price
FROM invoice_lines
GROUP BY stock_code
