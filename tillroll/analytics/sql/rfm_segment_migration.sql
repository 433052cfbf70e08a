WITH every_invoice AS (FROM invoices),
earlier AS (
    WITH invoices AS (FROM every_invoice WHERE invoice_date < '2023-10-01') FROM {{rfm_quintiles}} WHERE recent_is_high
), later AS (
    WITH invoices AS (FROM every_invoice WHERE invoice_date < '2024-01-01') FROM {{rfm_quintiles}} WHERE recent_is_high
)
SELECT coalesce(earlier.rfm_segment, 'Unscored') AS from_segment, later.rfm_segment AS to_segment,
       count(*) AS customer_count,
       sum(later.spent - coalesce(earlier.spent, 0))::DOUBLE AS monetary_added
FROM later LEFT JOIN earlier USING (customer_id)
GROUP BY ALL
