WITH items AS (SELECT *, count(*) OVER (PARTITION BY stock_code) AS baskets FROM {{basket_items}})
SELECT *, baskets_both / baskets_a AS confidence_a_to_b, baskets_both / baskets_b AS confidence_b_to_a,
       baskets_both * (SELECT count(DISTINCT invoice_no) FROM items) / (baskets_a * baskets_b) AS lift
FROM (
    SELECT a.stock_code AS code_a, b.stock_code AS code_b, count(*) AS baskets_both,
           a.baskets AS baskets_a, b.baskets AS baskets_b
    FROM items AS a JOIN items AS b USING (invoice_no)
    WHERE a.stock_code < b.stock_code
    GROUP BY ALL
)
WHERE baskets_both >= 3
