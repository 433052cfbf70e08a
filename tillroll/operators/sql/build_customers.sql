SELECT customer_id, first(country ORDER BY src_seq) AS country FROM {{clean_lines}} GROUP BY customer_id
