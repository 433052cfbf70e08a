SELECT invoice_line_id AS src_seq, invoice_no, stock_code, description,
       quantity::TEXT AS quantity,
       strftime(invoice_date, '%m/%d/%Y %H:%M') AS invoice_date,
       regexp_replace(rtrim(unit_price::DECIMAL(14, 4)::TEXT, '0'), '\.$', '.0') AS unit_price,
       if(customer_id = -1, '', customer_id::TEXT) AS customer_id,
       country
FROM invoice_lines
JOIN invoices USING (invoice_no)
JOIN customers USING (customer_id)
JOIN products USING (stock_code)
