SELECT invoice_no,
       TRY_CAST(regexp_extract(if(is_cancelled = 1, invoice_no[2:], invoice_no), '^\d+$') AS BIGINT) AS serial_no
FROM invoices
