WITH added AS (
    SELECT month, sum(line_revenue) AS added
    FROM (
        SELECT *, strftime(first(invoice_date) OVER (PARTITION BY invoice_no ORDER BY src_seq), '%Y-%m') AS month
        FROM {{new_lines}}
    )
    WHERE stock_code NOT IN ('POST', 'DOT', 'M', 'BANK CHARGES', 'AMAZONFEE')
    GROUP BY month
), months AS (
    SELECT *, coalesce(revenue, 0) + coalesce(added, 0) AS total
    FROM {{monthly_revenue}} FULL JOIN added USING (month)
)
SELECT month, revenue::DOUBLE AS revenue_before, coalesce(added, 0)::DOUBLE AS revenue_added,
       total::DOUBLE AS monthly_revenue, (sum(total) OVER (ORDER BY month))::DOUBLE AS running_total_revenue,
       if(revenue IS NULL, 'new', if(added IS NULL, 'unchanged', 'restated')) AS status
FROM months
