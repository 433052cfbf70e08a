SELECT stock_code, count(*) AS line_count, round(regr_slope(ln(quantity), ln(unit_price)), 4) AS elasticity
FROM {{product_lines}} ANTI JOIN {{price_outliers}} USING (invoice_line_id)
WHERE is_cancelled = 0 AND quantity > 0 AND unit_price > 0
GROUP BY stock_code
HAVING line_count >= 20 AND count(DISTINCT unit_price) >= 3
