WITH lines AS (
    SELECT line.country AS stated, buyer.country AS credited, header.customer_id = -1 AS guest, line.line_revenue
    FROM {{clean_lines}} AS line
    JOIN {{build_invoices}} AS header USING (invoice_no)
    JOIN {{build_customers}} AS buyer ON buyer.customer_id = header.customer_id
)
SELECT country,
       sum(if(stated = country, line_revenue, 0))::DOUBLE AS stated_revenue,
       sum(if(credited = country, line_revenue, 0))::DOUBLE AS model_revenue,
       count(*) FILTER (credited <> country) AS lines_moved_out,
       count(*) FILTER (credited <> country AND guest) AS guest_lines_moved_out
FROM (SELECT *, unnest(list_distinct([stated, credited])) AS country FROM lines)
GROUP BY country
