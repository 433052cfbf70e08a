SELECT invoice_no, customer_id, country FROM invoices JOIN customers USING (customer_id)
