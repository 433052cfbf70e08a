SELECT src_seq, line_revenue::DOUBLE AS line_revenue FROM {{parsed_export_rows}}
