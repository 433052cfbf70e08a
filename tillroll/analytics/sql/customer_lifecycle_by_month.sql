WITH buyers AS (SELECT list(month::TIMESTAMP) AS months FROM {{identified_orders}} GROUP BY customer_id),
states AS (
    SELECT month, list_contains(months, month) AS active,
           list_contains(months, month - INTERVAL 1 MONTH) AS was_active, list_min(months) = month AS is_new
    FROM buyers,
         (SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS month FROM {{identified_orders}})
)
SELECT strftime(month, '%Y-%m') AS month,
       count(*) FILTER (active) AS active_customers,
       count(*) FILTER (is_new) AS new_customers,
       count(*) FILTER (active AND was_active) AS retained_customers,
       count(*) FILTER (active AND NOT was_active AND NOT is_new) AS returning_customers,
       count(*) FILTER (was_active AND NOT active) AS dropped_customers
FROM states
GROUP BY ALL
