-- The orders that have lines, with the sum of those.
SELECT invoice_no, customer_id, invoice_date, sum(line_revenue) AS order_value
FROM {{identified_orders}} JOIN invoice_lines USING (invoice_no)
GROUP BY ALL
