WITH sent AS {{first_lines}}
SELECT invoice_no, if(invoice_no IN (SELECT invoice_no FROM invoices), 'replaced', 'new') AS origin, customer_id,
       strftime(invoice_date, '%Y-%m-%d %H:%M') AS invoice_date, is_cancelled, line_count,
       invoice_value::DOUBLE AS invoice_value
FROM sent
UNION ALL BY NAME
SELECT *, 'stored' AS origin FROM {{write_model}} ANTI JOIN sent USING (invoice_no)
