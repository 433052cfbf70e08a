SELECT * EXCLUDE (recent_is_high, spent)
FROM {{rfm_quintiles}}
WHERE NOT recent_is_high
QUALIFY row_number() OVER (ORDER BY monetary DESC, customer_id) <= 25
