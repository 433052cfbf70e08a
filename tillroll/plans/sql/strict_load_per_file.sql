WITH raw_export AS {{csv_export_rows}},
files AS (
    SELECT file_no, bool_or(accepted) AS accepted,
           min(record_no) FILTER (accepted AND (len(fields) <> 8 OR bad_field_count > 0)) AS first_bad_record,
           count(DISTINCT fields) FILTER (record_no > 0) AS distinct_records
    FROM export_files
    LEFT JOIN {{csv_records}} USING (file_no)
    LEFT JOIN {{parsed_export_rows}} ON src_seq = struct_pack(file_no, record_no)
    GROUP BY file_no
)
SELECT file_no,
       if(accepted, if(first_bad_record IS NULL, 'loaded', 'bad_record'), 'bad_header') AS status,
       first_bad_record,
       if(status = 'loaded', distinct_records, 0) AS lines_loaded
FROM files
