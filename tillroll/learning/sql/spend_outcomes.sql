-- What is known for certain beside a predicted spend.
SELECT customer_id,
       coalesce(sum(line_revenue) FILTER (year(day) = 2023 AND quarter(day) = 3), 0)::DOUBLE AS previous_spend,
       coalesce(sum(line_revenue) FILTER (year(day) = 2023 AND quarter(day) = 4), 0)::DOUBLE AS actual_spend
FROM {{identified_orders}} LEFT JOIN invoice_lines USING (invoice_no)
GROUP BY customer_id
HAVING min(day) < '2023-10-01'
