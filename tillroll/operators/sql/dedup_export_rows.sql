SELECT min(src_seq) AS src_seq, coalesce(COLUMNS(* EXCLUDE (src_seq)), ''), count(*) AS copies
FROM raw_export
GROUP BY ALL
