WITH raw_export AS {{csv_export_rows}}
SELECT * FROM {{load_audit}}
