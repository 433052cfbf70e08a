SELECT * FROM {{build_products}}
