SELECT invoice_no, customer_id, invoice_value::DOUBLE AS order_value, spent::DOUBLE / placed AS stored_mean
FROM {{first_lines}}
ANTI JOIN invoices USING (invoice_no)
JOIN (SELECT customer_id, sum(order_value) AS spent, count(*) AS placed FROM {{order_values}} GROUP BY ALL)
    USING (customer_id)
WHERE is_cancelled = 0 AND invoice_value * placed > 2 * spent
