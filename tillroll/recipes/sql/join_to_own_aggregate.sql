SELECT customer_id, invoice_no, strftime(invoice_date, '%Y-%m-%d %H:%M') AS invoice_date,
       strftime(min(invoice_date) OVER (PARTITION BY customer_id), '%Y-%m-%d %H:%M') AS first_order_date
FROM {{identified_orders}}
