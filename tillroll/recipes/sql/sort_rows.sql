SELECT stock_code, description, unit_price_avg::DOUBLE AS unit_price_avg
FROM products
WHERE is_product = 1
ORDER BY unit_price_avg DESC NULLS LAST, stock_code
