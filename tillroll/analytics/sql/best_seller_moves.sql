WITH ranked AS (
    SELECT country, month, month_no, stock_code, sum(line_revenue)::DOUBLE AS revenue,
           rank() OVER (PARTITION BY country, month ORDER BY sum(line_revenue) DESC) AS rank_in_country
    FROM {{product_lines}} JOIN customers USING (customer_id)
    WHERE is_cancelled = 0
    GROUP BY country, month, month_no, stock_code
)
SELECT * EXCLUDE (month_no)
FROM ranked
LEFT JOIN (SELECT country, month_no + 1 AS month_no, stock_code, rank_in_country AS prior_rank FROM ranked)
    USING (country, month_no, stock_code)
WHERE rank_in_country <= 2
