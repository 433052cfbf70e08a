WITH moves AS (
    SELECT *
    FROM (SELECT customer_id, country, invoice_date, src_seq FROM {{first_lines}} UNION ALL BY NAME FROM customers)
    WHERE customer_id <> -1 AND country <> ''
    QUALIFY country IS DISTINCT FROM
            lag(country) OVER (PARTITION BY customer_id ORDER BY invoice_date NULLS FIRST, src_seq)
)
SELECT customer_id, row_number() OVER in_order AS version_no, country,
       strftime(invoice_date, '%Y-%m-%d %H:%M') AS valid_from,
       strftime(lead(invoice_date) OVER in_order, '%Y-%m-%d %H:%M') AS valid_to
FROM moves
WINDOW in_order AS (PARTITION BY customer_id ORDER BY invoice_date NULLS FIRST, src_seq)
