SELECT country, rank() OVER (PARTITION BY country ORDER BY sum(line_revenue) DESC) AS rank_in_country,
       description, sum(line_revenue)::DOUBLE AS revenue
FROM {{product_lines}}
JOIN customers USING (customer_id)
SEMI JOIN {{top_groups_by_count}} USING (country)
WHERE is_cancelled = 0
GROUP BY country, stock_code, description
QUALIFY rank_in_country <= 2
