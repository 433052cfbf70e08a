SELECT stock_code, is_product FROM {{build_products}}
