-- What is known for certain beside a forecast.
SELECT stock_code, target AS month,
       sum(if(sold_in = target, quantity, 0))::BIGINT AS actual_units,
       sum(if(sold_in BETWEEN '2023-07' AND '2023-09', quantity, 0)) / 3 AS baseline_units
FROM (
    SELECT stock_code, quantity, month AS sold_in, unnest(['2023-10', '2023-11', '2023-12']) AS target
    FROM {{product_lines}}
    WHERE is_cancelled = 0 AND quantity > 0
)
GROUP BY stock_code, target
HAVING min(sold_in) < '2023-10'
