SELECT customer_id, avg(order_value)::DOUBLE AS mean_order_value FROM {{order_values}} GROUP BY customer_id
