SELECT * FROM {{load_audit}}
