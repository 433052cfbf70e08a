WITH raw_export AS {{csv_export_rows}},
     products AS {{flag_product}},
     invoices AS (SELECT invoice_no, invoice_date FROM {{first_lines}}),
     invoice_lines AS (SELECT invoice_no, stock_code, line_revenue FROM {{clean_lines}})
SELECT * FROM {{monthly_revenue_running_total}} JOIN {{month_over_month_growth}} USING (month, monthly_revenue)
