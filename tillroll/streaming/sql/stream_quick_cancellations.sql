SELECT undo.invoice_no AS cancellation_no, customer_id,
       first(placed.invoice_no ORDER BY placed.invoice_date DESC, placed.invoice_no DESC) AS order_no,
       min(date_diff('second', placed.invoice_date, undo.invoice_date)) // 60 AS minutes_after,
       count(*) AS candidate_count
FROM invoices AS undo JOIN {{identified_orders}} AS placed USING (customer_id)
WHERE undo.is_cancelled = 1
  AND undo.invoice_date BETWEEN placed.invoice_date AND placed.invoice_date + INTERVAL 1 HOUR
GROUP BY ALL
