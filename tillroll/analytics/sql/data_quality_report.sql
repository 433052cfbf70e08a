-- Shares are rounded in whole numbers, so that halves are exact.
SELECT metric, (20000 * hits + total) // nullif(2 * total, 0) / 100 AS value
FROM (
    SELECT unnest(['Guest checkout invoices (%)', 'Cancelled invoices (%)']) AS metric,
           unnest([count_if(customer_id = -1), count_if(is_cancelled = 1)]) AS hits,
           count(*) AS total
    FROM invoices
    UNION ALL
    SELECT 'Non-product lines (postage/fees) as % of all lines', count_if(is_product = 0), count(*)
    FROM invoice_lines JOIN products USING (stock_code)
)
UNION ALL
SELECT 'Line items with unit_price <= 0', coalesce(count_if(unit_price <= 0), 0) FROM invoice_lines
