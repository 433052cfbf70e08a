SELECT * EXCLUDE (src_seq, bad_price) FROM {{clean_export_lines}}
