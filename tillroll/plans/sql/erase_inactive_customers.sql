WITH kept AS (
    SELECT customer_id FROM invoices WHERE invoice_date >= '2023-01-01' UNION SELECT -1
), remaining AS (
    SELECT * FROM customers SEMI JOIN kept USING (customer_id)
    UNION ALL
    SELECT -1, '' WHERE -1 NOT IN (SELECT customer_id FROM customers)
), passed_on AS (
    SELECT invoice_no, kept.customer_id IS NULL AS taken_over, coalesce(kept.customer_id, -1) AS customer_id,
           (SELECT sum(line_revenue) FROM invoice_lines WHERE invoice_lines.invoice_no = invoices.invoice_no) AS revenue
    FROM invoices LEFT JOIN kept ON kept.customer_id = invoices.customer_id
)
SELECT customer_id, country, count(invoice_no) AS invoice_count, count(*) FILTER (taken_over) AS invoices_taken_over,
       coalesce(sum(revenue), 0)::DOUBLE AS lifetime_revenue
FROM remaining LEFT JOIN passed_on USING (customer_id)
GROUP BY customer_id, country
