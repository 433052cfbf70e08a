-- The mean is rounded in whole numbers, because DuckDB divides decimals as doubles.
SELECT stock_code,
       first(description ORDER BY votes DESC, src_seq) AS description,
       (stock_code NOT IN ('POST', 'DOT', 'M', 'BANK CHARGES', 'AMAZONFEE'))::INTEGER AS is_product,
       (sum(price) + 50 * count(price)) // nullif(100 * count(price), 0) / 100 AS unit_price_avg
FROM (
    SELECT *,
           count(*) OVER (PARTITION BY stock_code, description) AS votes,
           CASE WHEN unit_price > 0 THEN (unit_price * 10000)::BIGINT END AS price
    FROM {{clean_lines}}
)
GROUP BY stock_code
