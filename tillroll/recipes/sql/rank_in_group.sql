SELECT customer_id, country, count(*) AS order_count,
       rank() OVER (PARTITION BY country ORDER BY count(*) DESC) AS rank_in_country
FROM {{identified_orders}} JOIN customers USING (customer_id)
GROUP BY customer_id, country
