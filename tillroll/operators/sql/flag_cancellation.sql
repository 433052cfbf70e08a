SELECT src_seq, invoice_no, is_cancelled FROM {{parsed_export_rows}}
