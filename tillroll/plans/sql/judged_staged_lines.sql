-- The distinct staged lines, each with its reason for rejection or null.
SELECT *,
       CASE WHEN invoice_line_id IS NULL OR invoice_no IS NULL OR stock_code IS NULL OR quantity IS NULL
                 OR unit_price IS NULL OR line_revenue IS NULL THEN 'null_value'
            WHEN count(*) OVER (PARTITION BY invoice_line_id) > 1 THEN 'conflicting_key'
            WHEN invoice_no NOT IN (
                SELECT invoice_no FROM invoices
                UNION SELECT invoice_no FROM {{judged_staged_invoices}} WHERE reason IS NULL
            ) THEN 'unknown_invoice'
            WHEN stock_code NOT IN (SELECT stock_code FROM products) THEN 'unknown_product' END AS reason
FROM (SELECT *, count(*) AS copies FROM staged_lines GROUP BY ALL)
