-- The usable records of all files as one export.
SELECT struct_pack(file_no, record_no) AS src_seq, * EXCLUDE (file_no, record_no) FROM {{read_export_csv}}
