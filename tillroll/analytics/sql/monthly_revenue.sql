-- Net product revenue by month, exact.
SELECT month, sum(line_revenue) AS revenue FROM {{product_lines}} GROUP BY month
