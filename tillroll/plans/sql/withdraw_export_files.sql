WITH delivered AS MATERIALIZED {{csv_export_rows}},
remaining AS MATERIALIZED (
    SELECT * FROM delivered
    WHERE src_seq.file_no NOT IN (SELECT file_no FROM {{strict_load_per_file}} WHERE status = 'bad_record')
),
old AS (WITH raw_export AS (FROM delivered) FROM {{loaded_cells}}),
new AS (WITH raw_export AS (FROM remaining) FROM {{loaded_cells}}),
lines AS (
    WITH raw_export AS (FROM delivered)
    SELECT src_seq, row_number() OVER (ORDER BY src_seq) AS invoice_line_id FROM {{clean_lines}}
)
SELECT table_name, row_key, if(count(new.name) = 0, 'removed', 'changed') AS action,
       coalesce(string_agg(new.name, ',' ORDER BY new.name), '') AS changed_columns
FROM old LEFT JOIN new USING (table_name, row_key, name)
WHERE new.name IS NULL OR old.value IS DISTINCT FROM new.value
GROUP BY table_name, row_key
UNION ALL
SELECT 'invoice_lines', invoice_line_id::VARCHAR, 'removed', ''
FROM lines JOIN delivered USING (src_seq)
ANTI JOIN remaining
    USING (invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id, country)
