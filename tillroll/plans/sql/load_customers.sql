SELECT * FROM {{build_customers}}
