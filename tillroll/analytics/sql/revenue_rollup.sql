SELECT grain,
       if(grain LIKE 'country%', country, 'ALL') AS country,
       CASE WHEN grain LIKE '%month' THEN month WHEN grain LIKE '%year' THEN month[:4] ELSE 'ALL' END AS period,
       sum(line_revenue)::DOUBLE AS net_revenue,
       count(DISTINCT invoice_no) AS invoice_count,
       count(DISTINCT nullif(customer_id, -1)) AS customer_count
FROM (
    SELECT *, unnest(['country_month', 'country_year', 'country', 'month', 'year', 'total']) AS grain
    FROM {{product_lines}} JOIN customers USING (customer_id)
)
GROUP BY ALL
