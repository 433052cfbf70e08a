-- The clean export lines of invoices that aren't stored.
SELECT * FROM {{clean_lines}} ANTI JOIN invoices USING (invoice_no)
