-- The lines for goods, with their product, invoice and month.
SELECT *, strftime(invoice_date, '%Y-%m') AS month, 12 * year(invoice_date) + month(invoice_date) AS month_no
FROM invoice_lines JOIN products USING (stock_code) JOIN invoices USING (invoice_no)
WHERE is_product = 1
