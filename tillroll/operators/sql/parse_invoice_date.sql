SELECT src_seq, strftime(invoice_date, '%Y-%m-%d %H:%M') AS invoice_date FROM {{parsed_export_rows}}
