WITH ranked AS (
    SELECT stock_code, sum(line_revenue) AS revenue,
           row_number() OVER best_first AS revenue_rank,
           sum(revenue) OVER best_first AS so_far,
           sum(revenue) OVER () AS total
    FROM invoice_lines JOIN products USING (stock_code)
    WHERE is_product = 1
    GROUP BY stock_code
    HAVING revenue > 0
    WINDOW best_first AS (ORDER BY revenue DESC, stock_code)
)
SELECT stock_code, revenue::DOUBLE AS net_revenue, revenue_rank, so_far::DOUBLE / total AS cumulative_share,
       if(so_far - revenue < 0.8 * total, 'A', if(so_far - revenue < 0.95 * total, 'B', 'C')) AS abc_class
FROM ranked
