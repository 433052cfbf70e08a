SELECT DISTINCT stock_code, unit_price::DOUBLE AS unit_price FROM invoice_lines
