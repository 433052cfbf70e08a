SELECT * REPLACE (strftime(invoice_date, '%Y-%m-%d %H:%M') AS invoice_date, order_value::DOUBLE AS order_value)
FROM (
    FROM {{order_values}}
    WINDOW own AS (PARTITION BY customer_id)
    QUALIFY order_value * count(*) OVER own > 2 * sum(order_value) OVER own
)
QUALIFY row_number() OVER (ORDER BY order_value DESC, invoice_no) <= 25
