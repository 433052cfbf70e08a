WITH sent AS (SELECT invoice_no, stock_code, quantity, unit_price FROM {{clean_lines}}),
     kept AS (SELECT invoice_no, stock_code, quantity, unit_price FROM invoice_lines),
     only_stored AS (FROM kept EXCEPT ALL FROM sent),
     only_exported AS (FROM sent EXCEPT ALL FROM kept)
SELECT i.invoice_no,
       (i.customer_id, i.invoice_date, i.is_cancelled) <> (e.customer_id, e.invoice_date, e.is_cancelled)
           AS header_differs,
       (SELECT count(*) FROM only_stored WHERE invoice_no = i.invoice_no) AS lines_only_stored,
       (SELECT count(*) FROM only_exported WHERE invoice_no = i.invoice_no) AS lines_only_exported,
       (e.invoice_value
        - (SELECT coalesce(sum(line_revenue), 0) FROM invoice_lines WHERE invoice_no = i.invoice_no))::DOUBLE
           AS revenue_change
FROM invoices AS i JOIN {{first_lines}} AS e USING (invoice_no)
