-- Prices are taken in ten-thousandths, so that the median and the comparisons are exact.
SELECT invoice_line_id, stock_code, price / 10000 AS unit_price, middle / 10000 AS median_price,
       CASE WHEN price <= 0 THEN 'not_positive' WHEN price > 3 * middle THEN 'high'
            WHEN 3 * price < middle THEN 'low' END AS finding
FROM (
    SELECT invoice_line_id, stock_code, (unit_price * 10000)::BIGINT AS price,
           median(CASE WHEN price > 0 THEN price END) OVER (PARTITION BY stock_code) AS middle
    FROM invoice_lines JOIN products USING (stock_code)
    WHERE is_product = 1
)
WHERE finding IS NOT NULL
