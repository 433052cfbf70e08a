WITH sold AS (
    SELECT stock_code, month, month_no, sum(quantity) AS units, sum(line_revenue) AS revenue
    FROM {{product_lines}}
    WHERE is_cancelled = 0 AND quantity > 0 AND unit_price > 0
    GROUP BY ALL
), before AS (
    SELECT stock_code, month_no + 1 AS month_no, units AS old_units, revenue AS old_revenue FROM sold
)
SELECT max(month) AS month,
       (sum(revenue) - sum(old_revenue))::DOUBLE AS revenue_change,
       coalesce(sum((units - old_units) * (old_revenue / old_units)), 0) AS volume_effect,
       coalesce(sum(revenue - old_revenue), 0) - volume_effect AS price_effect,
       sum(if(old_units IS NULL, revenue, 0))::DOUBLE AS entering_effect,
       sum(if(units IS NULL, -old_revenue, 0))::DOUBLE AS leaving_effect
FROM sold FULL JOIN before USING (stock_code, month_no)
GROUP BY month_no
HAVING count(units) > 0 AND count(old_units) > 0
