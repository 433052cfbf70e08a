-- What is known for certain beside a lapse probability.
SELECT customer_id,
       1 - bool_or(year(day) = 2023 AND quarter(day) = 4)::INTEGER AS lapsed,
       date_diff('second', max(invoice_date) FILTER (day < '2023-10-01'), TIMESTAMP '2023-10-01') // 86400
           AS silent_days
FROM {{identified_orders}}
GROUP BY customer_id
HAVING silent_days IS NOT NULL
