WITH customers AS {{build_customers}},
     products AS {{build_products}},
     invoices AS (SELECT invoice_no, customer_id, invoice_date FROM {{first_lines}}),
     invoice_lines AS {{build_invoice_lines}}
SELECT * FROM {{flatten_model_to_export}}
