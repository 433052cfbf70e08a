SELECT strftime(invoice_date, '%Y-%m') AS month, count(*) AS line_count,
       count(*) FILTER (late > 60) AS late_over_hour, count(*) FILTER (late > 1440) AS late_over_day,
       count(*) FILTER (late > 10080) AS late_over_week, max(late) AS max_late_minutes
FROM (
    SELECT invoice_date, date_diff('minute', invoice_date, max(invoice_date) OVER (ORDER BY src_seq)) AS late
    FROM {{clean_lines}}
)
GROUP BY ALL
