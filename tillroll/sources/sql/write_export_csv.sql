SELECT row_number() OVER (ORDER BY src_seq) AS record_no, coalesce(COLUMNS(* EXCLUDE (src_seq)), '')
FROM raw_export
