SELECT invoice_no, customer_id, lag(invoice_no) OVER alike AS previous_invoice_no,
       date_diff('second', lag(invoice_date) OVER alike, invoice_date) // 60 AS minutes_apart, order_value
FROM (
    SELECT invoice_no, customer_id, invoice_date, sum(line_revenue)::DOUBLE AS order_value,
           list_sort(list(struct_pack(stock_code, quantity, unit_price))) AS content
    FROM {{identified_orders}} JOIN invoice_lines USING (invoice_no)
    GROUP BY ALL
)
WINDOW alike AS (PARTITION BY customer_id, content ORDER BY invoice_date, invoice_no)
QUALIFY invoice_date <= lag(invoice_date) OVER alike + INTERVAL 10 MINUTE
