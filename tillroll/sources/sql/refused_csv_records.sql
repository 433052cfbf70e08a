SELECT file_no, coalesce(record_no, 0) AS record_no, if(accepted, 'ragged_record', 'bad_header') AS problem,
       coalesce(record_text, '') AS record_text
FROM export_files LEFT JOIN {{csv_records}} USING (file_no)
WHERE if(accepted, len(fields) <> 8, coalesce(record_no, 0) = 0)
