SELECT stock_code, unit_price_avg::DOUBLE AS unit_price_avg, (max(unit_price_avg) OVER ())::DOUBLE AS highest_price
FROM products
WHERE is_product = 1
