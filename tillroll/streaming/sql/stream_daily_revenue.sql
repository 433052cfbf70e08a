SELECT invoice_date::DATE::TEXT AS invoice_day, country, count(*) AS line_count,
       sum(quantity)::BIGINT AS net_units, sum(line_revenue)::DOUBLE AS net_revenue
FROM {{clean_lines}}
WHERE stock_code NOT IN ('POST', 'DOT', 'M', 'BANK CHARGES', 'AMAZONFEE')
GROUP BY ALL
