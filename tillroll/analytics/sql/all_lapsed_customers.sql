-- Every customer with orders, but none in the last quarter of 2023.
SELECT customer_id, country,
       strftime(max(invoice_date), '%Y-%m-%d %H:%M') AS last_order_date,
       strftime(max(invoice_date) FILTER (is_cancelled = 0), '%Y-%m-%d %H:%M') AS last_purchase_date,
       sum(line_revenue)::DOUBLE AS lifetime_revenue
FROM (
    SELECT customer_id FROM {{identified_orders}}
    EXCEPT
    SELECT customer_id FROM {{identified_orders}} WHERE year(day) = 2023 AND quarter(day) = 4
)
JOIN customers USING (customer_id)
JOIN invoices USING (customer_id)
LEFT JOIN invoice_lines USING (invoice_no)
GROUP BY ALL
