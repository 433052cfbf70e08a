SELECT src_seq, unit_price::DOUBLE AS unit_price, bad_price FROM {{parsed_export_rows}}
