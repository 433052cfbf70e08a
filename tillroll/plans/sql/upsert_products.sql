WITH added AS {{new_lines}},
ballots AS (
    SELECT stock_code, description, unit_price, src_seq FROM added
    UNION ALL
    SELECT stock_code, description, unit_price, NULL
    FROM invoice_lines JOIN products USING (stock_code) SEMI JOIN added USING (stock_code)
), tallied AS (
    SELECT ballots.*, products.is_product, ballots.description = products.description AS is_stored,
           count(*) OVER (PARTITION BY stock_code, ballots.description) AS votes,
           CASE WHEN unit_price > 0 THEN (unit_price * 10000)::BIGINT END AS price
    FROM ballots LEFT JOIN products USING (stock_code)
)
SELECT stock_code,
       first(description ORDER BY votes DESC, is_stored DESC, src_seq) AS description,
       coalesce(max(is_product), (stock_code NOT IN ('POST', 'DOT', 'M', 'BANK CHARGES', 'AMAZONFEE'))::INTEGER)
           AS is_product,
       (sum(price) + 50 * count(price)) // nullif(100 * count(price), 0) / 100 AS unit_price_avg,
       if(count(is_stored) > 0, 'recomputed', 'inserted') AS action
FROM tallied
GROUP BY stock_code
UNION ALL
SELECT *, 'kept' FROM products ANTI JOIN added USING (stock_code)
