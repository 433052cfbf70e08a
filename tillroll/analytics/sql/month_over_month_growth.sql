-- Growth is cut off in hundredths of a percent and then rounded, so that halves are exact.
SELECT month, revenue::DOUBLE AS monthly_revenue, base::DOUBLE AS prior_month_revenue,
       round(((revenue - base) * 1000000)::HUGEINT // nullif(base * 100, 0)::HUGEINT / 10) / 10 AS mom_growth_pct
FROM (SELECT *, lag(revenue) OVER (ORDER BY month) AS base FROM {{monthly_revenue}})
