SELECT month, revenue::DOUBLE AS monthly_revenue,
       (sum(revenue) OVER (ORDER BY month))::DOUBLE AS running_total_revenue
FROM {{monthly_revenue}}
