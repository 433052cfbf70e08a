SELECT * FROM (
    SELECT 'staged_invoices' AS table_name, invoice_no AS row_key, reason, copies FROM {{judged_staged_invoices}}
    UNION ALL
    SELECT 'staged_lines', invoice_line_id::TEXT, reason, copies FROM {{judged_staged_lines}}
)
WHERE reason IS NOT NULL
