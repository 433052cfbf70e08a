SELECT * FROM {{build_invoices}}
