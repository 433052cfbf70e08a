-- What published and diverted lines of each closed day add up to, wherever the batches fall.
SELECT invoice_date::DATE::TEXT AS invoice_day, count(*) AS line_count, sum(line_revenue)::DOUBLE AS revenue
FROM {{clean_lines}}
GROUP BY ALL
