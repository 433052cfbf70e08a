SELECT country, year(invoice_date) || '-Q' || quarter(invoice_date) AS year_quarter,
       count(DISTINCT invoice_no) AS order_count,
       count(DISTINCT customer_id) FILTER (customer_id <> -1) AS buyer_count,
       count(DISTINCT stock_code) AS product_count,
       sum(quantity)::BIGINT AS units,
       sum(line_revenue)::DOUBLE AS revenue
FROM {{product_lines}} JOIN customers USING (customer_id)
WHERE is_cancelled = 0
GROUP BY ALL
