SELECT strftime(cohort, '%Y-%m') AS cohort_month,
       count(*) AS cohort_size,
       count(*) FILTER (list_contains(months, cohort + INTERVAL 1 MONTH)) AS active_month_1,
       count(*) FILTER (list_contains(months, cohort + INTERVAL 2 MONTH)) AS active_month_2,
       count(*) FILTER (list_contains(months, cohort + INTERVAL 3 MONTH)) AS active_month_3,
       (2000 * active_month_1 + cohort_size) // (2 * cohort_size) / 10 AS retained_month_1_pct
FROM (SELECT min(month) AS cohort, list(month::TIMESTAMP) AS months FROM {{identified_orders}} GROUP BY customer_id)
GROUP BY cohort
