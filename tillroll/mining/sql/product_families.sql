WITH RECURSIVE links AS (
    SELECT unnest([code_a, code_b]) AS stock_code, unnest([code_b, code_a]) AS other
    FROM {{product_pair_affinity}}
    WHERE 5 * baskets_both >= greatest(baskets_a, baskets_b)
), reached AS (
    SELECT stock_code AS origin, stock_code FROM products WHERE is_product = 1
    UNION
    SELECT origin, other FROM reached JOIN links USING (stock_code)
)
SELECT origin AS stock_code, min(reached.stock_code) AS family_code, count(*) AS family_size
FROM reached
GROUP BY origin
