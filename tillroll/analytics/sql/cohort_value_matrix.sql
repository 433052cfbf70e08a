WITH cells AS (
    SELECT cohort, month, count(*) AS cohort_size, count(ordered) AS active_customers,
           coalesce(sum(revenue), 0) AS revenue
    FROM (
        SELECT customer_id, min(month) AS cohort,
               unnest(generate_series(cohort, (SELECT max(invoice_date) FROM invoices), INTERVAL 1 MONTH)) AS month
        FROM {{identified_orders}}
        GROUP BY customer_id
    )
    LEFT JOIN (SELECT DISTINCT customer_id, month, true AS ordered FROM {{identified_orders}})
        USING (customer_id, month)
    LEFT JOIN (
        SELECT customer_id, date_trunc('month', invoice_date) AS month, sum(line_revenue) AS revenue
        FROM {{product_lines}}
        GROUP BY 1, 2
    ) USING (customer_id, month)
    GROUP BY cohort, month
)
SELECT strftime(cohort, '%Y-%m') AS cohort_month, date_diff('month', cohort, month) AS month_offset, cohort_size,
       active_customers, (2000 * active_customers + cohort_size) // (2 * cohort_size) / 10 AS retained_pct,
       revenue::DOUBLE AS net_revenue,
       (sum(revenue) OVER (PARTITION BY cohort ORDER BY month))::DOUBLE / cohort_size AS cumulative_per_customer
FROM cells
