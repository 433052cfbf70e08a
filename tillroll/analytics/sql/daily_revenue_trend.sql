WITH traded AS (SELECT invoice_date::DATE AS day, sum(line_revenue) AS revenue FROM {{product_lines}} GROUP BY ALL),
calendar AS (
    SELECT day, coalesce(revenue, 0) AS revenue
    FROM (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM traded)
    LEFT JOIN traded USING (day)
)
SELECT day::TEXT AS invoice_day, revenue::DOUBLE AS net_revenue,
       avg(revenue) OVER (ORDER BY day ROWS 6 PRECEDING) AS avg_7_days,
       avg(revenue) OVER (ORDER BY day ROWS 27 PRECEDING) AS avg_28_days,
       (sum(revenue) OVER (PARTITION BY year(day), month(day) ORDER BY day))::DOUBLE AS month_to_date,
       (lag(revenue, 364) OVER (ORDER BY day))::DOUBLE AS year_ago_revenue
FROM calendar
