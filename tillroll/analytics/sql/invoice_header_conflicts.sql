SELECT invoice_no, count(*) AS line_count, count(DISTINCT customer_id) AS customer_count,
       count(DISTINCT invoice_date) AS date_count, count(DISTINCT country) AS country_count,
       count(*) FILTER (overruled) AS overruled_lines,
       sum(if(overruled, line_revenue, 0))::DOUBLE AS overruled_revenue
FROM (
    SELECT *, customer_id <> first(customer_id) OVER own OR invoice_date <> first(invoice_date) OVER own AS overruled
    FROM {{clean_lines}}
    WINDOW own AS (PARTITION BY invoice_no ORDER BY src_seq)
)
GROUP BY invoice_no
HAVING greatest(customer_count, date_count, country_count) > 1
