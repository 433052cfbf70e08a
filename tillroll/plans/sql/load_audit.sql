SELECT * FROM (
    SELECT count(*) AS rows_read,
           count(*) FILTER (NOT is_first) AS duplicates_dropped,
           count(*) FILTER (is_first AND NOT loaded) AS malformed_rows,
           count(*) FILTER (loaded AND unit_price <= 0) AS bad_price_rows,
           count(DISTINCT customer_id) FILTER (loaded) AS customers,
           count(DISTINCT stock_code) FILTER (loaded) AS products,
           count(DISTINCT invoice_no) FILTER (loaded) AS invoices,
           count(*) FILTER (loaded) AS invoice_lines
    FROM (SELECT *, is_first AND bad_field_count = 0 AS loaded FROM {{parsed_export_rows}})
) UNPIVOT (value FOR metric IN (COLUMNS(*)))
