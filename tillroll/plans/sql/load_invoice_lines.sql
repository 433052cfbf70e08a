SELECT * FROM {{build_invoice_lines}}
