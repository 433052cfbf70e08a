SELECT src_seq,
       min(src_seq) OVER (PARTITION BY invoice_no, stock_code, quantity, unit_price, customer_id, invoice_date)
           AS first_src_seq,
       invoice_no, stock_code, line_revenue::DOUBLE AS line_revenue
FROM {{clean_lines}}
QUALIFY src_seq > first_src_seq
