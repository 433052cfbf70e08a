WITH counts AS (
    SELECT file_no, count(*) AS record_count, count(*) FILTER (copy_no = 1) AS new_records
    FROM (
        SELECT file_no,
               row_number() OVER (PARTITION BY invoice_no, stock_code, description, quantity, invoice_date,
                                               unit_price, customer_id, country
                                  ORDER BY file_no, record_no) AS copy_no
        FROM {{read_export_csv}}
    )
    GROUP BY file_no
)
SELECT file_no, coalesce(record_count, 0) AS record_count, coalesce(new_records, 0) AS new_records,
       nullif(min(file_no) OVER (PARTITION BY csv_text), file_no) AS same_as_file
FROM export_files LEFT JOIN counts USING (file_no)
