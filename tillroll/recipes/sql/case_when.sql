SELECT invoice_line_id,
       CASE WHEN quantity = 0 THEN 'void' WHEN quantity < 0 THEN 'return' WHEN unit_price < 0 THEN 'credit'
            WHEN unit_price = 0 THEN 'gift' ELSE 'sale' END AS kind
FROM invoice_lines
