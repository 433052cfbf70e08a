SELECT src_seq, invoice_no, stock_code FROM {{parsed_export_rows}}
