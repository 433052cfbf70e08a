-- The line that gives each exported invoice its header, with the totals of all the invoice's lines.
SELECT *,
       count(*) OVER (PARTITION BY invoice_no) AS line_count,
       sum(line_revenue) OVER (PARTITION BY invoice_no) AS invoice_value
FROM {{clean_lines}}
QUALIFY src_seq = min(src_seq) OVER (PARTITION BY invoice_no)
