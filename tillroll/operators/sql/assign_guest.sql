SELECT src_seq, customer_id FROM {{parsed_export_rows}}
