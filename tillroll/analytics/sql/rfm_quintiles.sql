-- Every buyer's measures and quintiles, once for each direction of the recency score, and the segments.
WITH buyers AS (
    SELECT customer_id, country, count(DISTINCT invoice_no) AS frequency, sum(line_revenue) AS spent,
           date_diff('second', max(invoice_date), (SELECT max(invoice_date) FROM invoices)) AS silence
    FROM {{product_lines}} JOIN customers USING (customer_id)
    WHERE is_cancelled = 0 AND customer_id <> -1
    GROUP BY customer_id, country
), tiled AS (
    SELECT recent_is_high, spent, customer_id, country, silence // 86400 AS days_since_last_order, frequency,
           spent::DOUBLE AS monetary,
           ntile(5) OVER (direction ORDER BY if(recent_is_high, -silence, silence), customer_id) AS recency_score,
           ntile(5) OVER (direction ORDER BY frequency, customer_id) AS frequency_score,
           ntile(5) OVER (direction ORDER BY spent, customer_id) AS monetary_score
    FROM (SELECT *, unnest([true, false]) AS recent_is_high FROM buyers)
    WINDOW direction AS (PARTITION BY recent_is_high)
)
SELECT *,
       CASE WHEN least(recency_score, frequency_score, monetary_score) >= 4 THEN 'Champion'
            WHEN recency_score >= 4 AND frequency_score <= 2 THEN 'New / Promising'
            WHEN recency_score <= 2 AND frequency_score >= 4 THEN 'At Risk (was loyal)'
            WHEN recency_score <= 2 AND frequency_score <= 2 THEN 'Lost / Inactive'
            ELSE 'Regular' END AS rfm_segment
FROM tiled
