SELECT * EXCLUDE (last_order_date)
FROM {{all_lapsed_customers}}
LEFT JOIN (
    SELECT customer_id, stock_code AS favourite_code, description AS favourite_description
    FROM {{product_lines}}
    WHERE is_cancelled = 0
    GROUP BY customer_id, stock_code, description
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY sum(line_revenue) DESC, stock_code) = 1
) USING (customer_id)
