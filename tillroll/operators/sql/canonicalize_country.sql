SELECT src_seq, country FROM {{parsed_export_rows}}
