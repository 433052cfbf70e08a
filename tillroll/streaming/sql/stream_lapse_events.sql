SELECT customer_id, strftime(COLUMNS(* EXCLUDE (customer_id)), '%Y-%m-%d %H:%M')
FROM (
    SELECT customer_id, invoice_date AS last_order_date, invoice_date + INTERVAL 90 DAY AS lapsed_at,
           lead(invoice_date) OVER (PARTITION BY customer_id ORDER BY invoice_date) AS returned_at
    FROM {{identified_orders}}
    QUALIFY coalesce(returned_at, (SELECT max(invoice_date) FROM invoices)) > lapsed_at
)
