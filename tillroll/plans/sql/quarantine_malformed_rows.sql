SELECT src_seq,
       unnest(CASE WHEN quantity IS NULL THEN {bad_field: 'quantity', bad_value: raw.quantity}
                   WHEN unit_price IS NULL THEN {bad_field: 'unit_price', bad_value: raw.unit_price}
                   WHEN customer_id IS NULL THEN {bad_field: 'customer_id', bad_value: raw.customer_id}
                   ELSE {bad_field: 'invoice_date', bad_value: raw.invoice_date} END),
       bad_field_count
FROM {{parsed_export_rows}}
WHERE bad_field_count > 0
