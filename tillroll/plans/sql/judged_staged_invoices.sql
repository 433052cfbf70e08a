-- The distinct staged invoices, each with its reason for rejection or null.
SELECT *,
       CASE WHEN invoice_no IS NULL OR customer_id IS NULL OR invoice_date IS NULL OR is_cancelled IS NULL
                 THEN 'null_value'
            WHEN count(*) OVER (PARTITION BY invoice_no) > 1 THEN 'conflicting_key'
            WHEN customer_id NOT IN (SELECT customer_id FROM customers) THEN 'unknown_customer' END AS reason
FROM (SELECT *, count(*) AS copies FROM staged_invoices GROUP BY ALL)
