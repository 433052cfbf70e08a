SELECT strftime(invoice_date, '%Y-%m') AS month, count(*) AS line_count,
       count(*) FILTER (customer_id = -1) AS guest_lines, count(*) FILTER (is_cancelled = 1) AS cancelled_lines,
       count(*) FILTER (unit_price <= 0) AS bad_price_lines, count(*) FILTER (is_product = 0) AS fee_lines,
       (20000 * bad_price_lines + line_count) // (2 * line_count) / 100 AS bad_price_pct,
       (20000 * fee_lines + line_count) // (2 * line_count) / 100 AS fee_pct
FROM invoice_lines JOIN products USING (stock_code) JOIN invoices USING (invoice_no)
GROUP BY 1
