SELECT stock_code, unit_price_avg FROM {{build_products}}
