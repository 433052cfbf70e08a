SELECT strftime(invoice_date, '%Y-%m') AS month,
       sum(if(is_product = 1 AND is_cancelled = 0, line_revenue, 0))::DOUBLE AS gross_revenue,
       sum(if(is_product = 1 AND is_cancelled = 0 AND customer_id = -1, line_revenue, 0))::DOUBLE
           AS guest_gross_revenue,
       sum(if(is_product = 1 AND is_cancelled = 1, line_revenue, 0))::DOUBLE AS cancelled_revenue,
       sum(if(is_product = 1, line_revenue, 0))::DOUBLE AS net_revenue,
       sum(if(is_product = 0, line_revenue, 0))::DOUBLE AS fee_revenue,
       sum(line_revenue)::DOUBLE AS total_revenue
FROM invoice_lines JOIN products USING (stock_code) JOIN invoices USING (invoice_no)
GROUP BY ALL
