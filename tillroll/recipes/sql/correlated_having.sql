SELECT invoice_no, customer_id, order_value::DOUBLE AS order_value
FROM (
    FROM {{order_values}}
    WINDOW own AS (PARTITION BY customer_id)
    QUALIFY order_value * count(*) OVER own > sum(order_value) OVER own
)
