SELECT src_seq, quantity, unit_price::DOUBLE AS unit_price FROM {{parsed_export_rows}}
