WITH all_invoices AS (FROM invoices UNION ALL FROM staged_invoices),
     all_lines AS (FROM invoice_lines UNION ALL FROM staged_lines)
SELECT * FROM (
    FROM (
        SELECT count(customer_id) - count(DISTINCT customer_id) AS "pk:customers",
               count(*) - count(COLUMNS('.+')) AS "not_null:customers.\0"
        FROM customers
    ), (
        SELECT count(stock_code) - count(DISTINCT stock_code) AS "pk:products",
               count(*) - count(COLUMNS('stock_code|description|is_product')) AS "not_null:products.\0"
        FROM products
    ), (
        SELECT count(invoice_no) - count(DISTINCT invoice_no) AS "pk:invoices",
               count(*) - count(COLUMNS('.+')) AS "not_null:invoices.\0"
        FROM all_invoices
    ), (
        SELECT count(invoice_line_id) - count(DISTINCT invoice_line_id) AS "pk:invoice_lines",
               count(*) - count(COLUMNS('.+')) AS "not_null:invoice_lines.\0"
        FROM all_lines
    ), (
        SELECT count(customer_id) AS "fk:invoices.customer_id"
        FROM all_invoices ANTI JOIN customers USING (customer_id)
    ), (
        SELECT count(invoice_no) AS "fk:invoice_lines.invoice_no"
        FROM all_lines ANTI JOIN all_invoices USING (invoice_no)
    ), (
        SELECT count(stock_code) AS "fk:invoice_lines.stock_code"
        FROM all_lines ANTI JOIN products USING (stock_code)
    )
) UNPIVOT (violations FOR constraint_name IN (COLUMNS(*)))
