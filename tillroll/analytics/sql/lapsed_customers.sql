SELECT * EXCLUDE (last_purchase_date)
FROM {{all_lapsed_customers}}
QUALIFY row_number() OVER (ORDER BY lifetime_revenue DESC NULLS LAST, customer_id) <= 25
