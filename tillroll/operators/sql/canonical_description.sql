SELECT stock_code, description FROM {{build_products}}
