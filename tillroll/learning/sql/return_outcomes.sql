-- What is known for certain beside a return probability.
SELECT invoice_no, (count(return_line_id) > 0)::INTEGER AS returned
FROM {{identified_orders}} LEFT JOIN {{match_returns_to_orders}} ON order_invoice_no = invoice_no
WHERE year(day) = 2023 AND quarter(day) = 4
GROUP BY invoice_no
