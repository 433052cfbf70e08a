WITH added AS (
    SELECT count(DISTINCT customer_id) FILTER (customer_id NOT IN (SELECT customer_id FROM customers))
               AS customers,
           count(DISTINCT stock_code) FILTER (stock_code NOT IN (SELECT stock_code FROM products)) AS products,
           count(DISTINCT invoice_no) AS invoices,
           count(*) AS invoice_lines
    FROM {{new_lines}}
)
SELECT table_name, row_count AS rows_before, rows_added, row_count + rows_added AS rows_after
FROM {{read_model}}
JOIN (FROM added UNPIVOT (rows_added FOR table_name IN (COLUMNS(*)))) USING (table_name)
