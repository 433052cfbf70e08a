WITH RECURSIVE items AS (
    SELECT *, count(DISTINCT invoice_no) OVER () AS total
    FROM {{basket_items}}
    QUALIFY count(*) OVER (PARTITION BY stock_code) >= greatest(10, total / 1000)
), found AS (
    SELECT invoice_no, [stock_code] AS codes, total FROM items
    UNION ALL
    SELECT invoice_no, list_append(found.codes, stock_code), total
    FROM found JOIN items USING (invoice_no, total)
    WHERE stock_code > found.codes[-1] AND len(found.codes) < 5
    QUALIFY count(*) OVER (PARTITION BY found.codes, stock_code) >= greatest(10, total / 1000)
)
SELECT array_to_string(codes, '|') AS stock_codes, len(codes) AS set_size, count(*) AS basket_count,
       count(*) / total AS support
FROM found
WHERE len(codes) >= 2
GROUP BY codes, total
