SELECT country, count(*) AS customer_count
FROM customers
GROUP BY country
QUALIFY row_number() OVER (ORDER BY customer_count DESC, country) <= 5
