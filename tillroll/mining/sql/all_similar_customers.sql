-- Every pair that the search for similar customers may find; it is allowed to miss a few.
WITH ranges AS (
    SELECT *, count(*) OVER (PARTITION BY customer_id) AS size
    FROM (SELECT DISTINCT customer_id, stock_code FROM {{product_lines}} WHERE is_cancelled = 0 AND customer_id <> -1)
    QUALIFY size >= 10
)
SELECT a.customer_id AS customer_a, b.customer_id AS customer_b, count(*) AS shared_products,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM ranges AS a JOIN ranges AS b USING (stock_code)
WHERE a.customer_id < b.customer_id
GROUP BY a.customer_id, b.customer_id, a.size, b.size
HAVING similarity >= 0.7
