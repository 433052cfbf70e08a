SELECT active_months, count(*) AS customer_count
FROM (SELECT count(DISTINCT month) AS active_months FROM {{identified_orders}} GROUP BY customer_id)
GROUP BY active_months
