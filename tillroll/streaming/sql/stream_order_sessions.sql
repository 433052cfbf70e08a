SELECT customer_id, strftime(min(invoice_date), '%Y-%m-%d %H:%M') AS first_order_date,
       strftime(max(invoice_date), '%Y-%m-%d %H:%M') AS last_order_date, count(*) AS order_count
FROM (
    SELECT *, count(*) FILTER (invoice_date > previous + INTERVAL 30 MINUTE)
                  OVER (PARTITION BY customer_id ORDER BY invoice_date) AS session_no
    FROM (
        SELECT *, lag(invoice_date) OVER (PARTITION BY customer_id ORDER BY invoice_date) AS previous
        FROM {{identified_orders}}
    )
)
GROUP BY customer_id, session_no
HAVING order_count >= 2
