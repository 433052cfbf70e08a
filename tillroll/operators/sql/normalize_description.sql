SELECT src_seq, description FROM {{parsed_export_rows}}
