SELECT year(day) AS year,
       count(DISTINCT customer_id) FILTER (quarter(day) = 1) AS buyers_q1,
       count(DISTINCT customer_id) FILTER (quarter(day) = 2) AS buyers_q2,
       count(DISTINCT customer_id) FILTER (quarter(day) = 3) AS buyers_q3,
       count(DISTINCT customer_id) FILTER (quarter(day) = 4) AS buyers_q4
FROM {{identified_orders}}
GROUP BY ALL
