SELECT row_number() OVER (ORDER BY src_seq) AS invoice_line_id, invoice_no, stock_code, quantity,
       unit_price::DOUBLE AS unit_price, line_revenue::DOUBLE AS line_revenue
FROM {{clean_lines}}
