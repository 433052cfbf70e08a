WITH months AS (
    SELECT stock_code, month, month_no, (sum(line_revenue) * 100)::HUGEINT AS cents
    FROM {{product_lines}}
    GROUP BY ALL
)
SELECT m.stock_code, m.month, m.cents / 100 AS net_revenue,
       sum(m.cents) OVER (PARTITION BY m.stock_code ORDER BY m.month) / 100 AS running_total,
       round(10000 * (m.cents - one.cents) // nullif(one.cents, 0) / 10) / 10 AS mom_growth_pct,
       round(10000 * (m.cents - twelve.cents) // nullif(twelve.cents, 0) / 10) / 10 AS yoy_growth_pct
FROM months AS m
LEFT JOIN months AS one ON one.stock_code = m.stock_code AND one.month_no = m.month_no - 1
LEFT JOIN months AS twelve ON twelve.stock_code = m.stock_code AND twelve.month_no = m.month_no - 12
