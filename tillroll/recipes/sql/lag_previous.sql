SELECT invoice_no, customer_id, strftime(invoice_date, '%Y-%m-%d %H:%M') AS invoice_date,
       strftime(lag(invoice_date) OVER (PARTITION BY customer_id ORDER BY invoice_date, invoice_no),
                '%Y-%m-%d %H:%M') AS previous_order_date
FROM {{identified_orders}}
