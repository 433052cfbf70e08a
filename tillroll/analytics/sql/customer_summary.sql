SELECT customer_id, country,
       count(DISTINCT invoice_no) FILTER (is_cancelled = 0) AS order_count,
       count(DISTINCT invoice_no) FILTER (is_cancelled = 1) AS cancellation_count,
       strftime(min(invoice_date) FILTER (is_cancelled = 0), '%Y-%m-%d %H:%M') AS first_order_date,
       strftime(max(invoice_date) FILTER (is_cancelled = 0), '%Y-%m-%d %H:%M') AS last_order_date,
       count(DISTINCT date_trunc('month', invoice_date)) FILTER (is_cancelled = 0) AS active_months,
       count(DISTINCT stock_code) FILTER (is_cancelled = 0 AND is_product = 1) AS product_count,
       sum(if(is_product = 1, line_revenue, 0))::DOUBLE AS net_product_revenue,
       sum(if(is_product = 0, line_revenue, 0))::DOUBLE AS fee_revenue
FROM customers
LEFT JOIN invoices USING (customer_id)
LEFT JOIN invoice_lines USING (invoice_no)
LEFT JOIN products USING (stock_code)
WHERE customer_id <> -1
GROUP BY ALL
