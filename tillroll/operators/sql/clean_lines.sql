-- The export's invoice lines in exact types.
SELECT * EXCLUDE (raw, bad_field_count, is_first)
FROM {{parsed_export_rows}}
WHERE is_first AND bad_field_count = 0
