SELECT invoice_no, customer_id, strftime(invoice_date, '%Y-%m-%d %H:%M') AS invoice_date, is_cancelled,
       buyer.country, line_count, invoice_value::DOUBLE AS invoice_value
FROM {{first_lines}} JOIN {{build_customers}} AS buyer USING (customer_id)
