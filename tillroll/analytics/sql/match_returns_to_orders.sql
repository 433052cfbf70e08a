WITH lines AS (FROM {{product_lines}} WHERE customer_id <> -1)
SELECT back.invoice_line_id AS return_line_id, back.customer_id, back.stock_code,
       sold.invoice_line_id AS order_line_id, sold.invoice_no AS order_invoice_no,
       date_diff('second', sold.invoice_date, back.invoice_date) // 86400 AS days_between,
       -back.quantity > sold.quantity AS exceeds_order
FROM (FROM lines WHERE is_cancelled = 1 AND quantity < 0) AS back
LEFT JOIN (FROM lines WHERE is_cancelled = 0 AND quantity > 0) AS sold
       ON sold.customer_id = back.customer_id AND sold.stock_code = back.stock_code
      AND sold.invoice_date <= back.invoice_date
QUALIFY row_number() OVER (PARTITION BY return_line_id ORDER BY sold.invoice_date DESC, order_line_id DESC) = 1
