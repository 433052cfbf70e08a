SELECT invoice_no, date_diff('month', invoice_date, max(invoice_date) OVER ()) AS months_back FROM invoices
