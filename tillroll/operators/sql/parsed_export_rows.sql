-- Every export row in its types, with null for a malformed field and the untouched text in raw.
WITH filled AS (
    SELECT src_seq, coalesce(COLUMNS(* EXCLUDE (src_seq)), '') FROM raw_export
), stripped AS (
    SELECT src_seq,
           struct_pack(invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id,
                       country) AS raw,
           regexp_replace(COLUMNS(* EXCLUDE (src_seq)),
                          '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g')
    FROM filled
), typed AS (
    SELECT src_seq,
           raw,
           invoice_no,
           upper(replace(stock_code, 'ß', 'ss')) AS stock_code,
           upper(replace(regexp_replace(description, '[\pZ\t-\r\x1c-\x1f\x85]+', ' ', 'g'), 'ß', 'ss'))
               AS description,
           CASE WHEN quantity SIMILAR TO '[+-]?\d{1,8}' THEN quantity::BIGINT END AS quantity,
           CASE WHEN invoice_date SIMILAR TO '\d\d?/\d\d?/(19|[2-9]\d)\d\d \d\d?:\d\d?'
                THEN try_strptime(invoice_date, '%m/%d/%Y %H:%M') END AS invoice_date,
           CASE WHEN unit_price SIMILAR TO '[+-]?\d{1,8}(\.\d{1,4})?' THEN unit_price::DECIMAL(14, 4) END
               AS unit_price,
           CASE WHEN customer_id = '' THEN -1
                WHEN customer_id SIMILAR TO '[+-]?\d{1,18}' THEN customer_id::BIGINT END AS customer_id,
           if(lower(country) IN ('uk', 'u.k.', 'united kingdom'), 'United Kingdom', country) AS country
    FROM stripped
)
SELECT *,
       (invoice_no[1] IN ('C', 'c'))::INTEGER AS is_cancelled,
       round(quantity * unit_price::DECIMAL(28, 4), 2) AS line_revenue,
       (unit_price <= 0)::INTEGER AS bad_price,
       4 - list_count([quantity::TEXT, unit_price::TEXT, customer_id::TEXT, invoice_date::TEXT])
           AS bad_field_count,
       src_seq = min(src_seq) OVER (PARTITION BY raw) AS is_first
FROM typed
