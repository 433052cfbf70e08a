WITH ordered AS {{identified_orders}}
SELECT today::TEXT AS as_of_day,
       count(DISTINCT customer_id) FILTER (today - day < 30) AS active_30_days,
       count(DISTINCT customer_id) FILTER (today - day < 90) AS active_90_days,
       count(DISTINCT customer_id) - active_90_days AS lapsed_90_days
FROM (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS today FROM ordered)
JOIN ordered ON day <= today
GROUP BY today
