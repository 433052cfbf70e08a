-- Every value of the customers, products and invoices that the export gives, as text.
SELECT 'customers' AS table_name, customer_id::VARCHAR AS row_key, 'country' AS name, country AS value
FROM {{build_customers}}
UNION ALL
SELECT 'products', * FROM (SELECT COLUMNS(*)::VARCHAR FROM {{build_products}})
UNPIVOT INCLUDE NULLS (value FOR name IN (description, is_product, unit_price_avg))
UNION ALL
SELECT 'invoices', * FROM (SELECT COLUMNS(*)::VARCHAR FROM {{build_invoices}})
UNPIVOT INCLUDE NULLS (value FOR name IN (customer_id, invoice_date, is_cancelled))
