WITH new_invoices AS (SELECT * EXCLUDE (copies, reason) FROM {{judged_staged_invoices}} WHERE reason IS NULL),
     new_lines AS (SELECT * EXCLUDE (copies, reason) FROM {{judged_staged_lines}} WHERE reason IS NULL),
     all_lines AS (FROM new_lines UNION ALL FROM invoice_lines ANTI JOIN new_lines USING (invoice_line_id)),
     changed AS (FROM new_invoices EXCEPT FROM invoices),
all_invoices AS (
    SELECT *, if(invoice_no IN (SELECT invoice_no FROM invoices), 'updated', 'inserted') AS action FROM changed
    UNION ALL
    SELECT *, 'unchanged' FROM invoices ANTI JOIN changed USING (invoice_no)
)
SELECT invoice_no, customer_id, strftime(invoice_date, '%Y-%m-%d %H:%M') AS invoice_date, is_cancelled, action,
       count(line_revenue) AS line_count, coalesce(sum(line_revenue), 0)::DOUBLE AS invoice_value
FROM all_invoices LEFT JOIN all_lines USING (invoice_no)
GROUP BY ALL
