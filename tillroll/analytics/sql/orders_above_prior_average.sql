SELECT invoice_no, customer_id, strftime(invoice_date, '%Y-%m-%d %H:%M') AS invoice_date,
       order_value::DOUBLE AS order_value, prior_orders, spent::DOUBLE / prior_orders AS prior_mean
FROM (
    SELECT *, count(*) OVER earlier AS prior_orders, sum(order_value) OVER earlier AS spent
    FROM {{order_values}}
    WINDOW earlier AS (PARTITION BY customer_id ORDER BY invoice_date RANGE UNBOUNDED PRECEDING EXCLUDE GROUP)
    QUALIFY order_value * prior_orders > 2 * spent
)
