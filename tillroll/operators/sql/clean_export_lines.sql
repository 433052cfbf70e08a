SELECT * REPLACE (strftime(invoice_date, '%Y-%m-%d %H:%M') AS invoice_date,
                  unit_price::DOUBLE AS unit_price,
                  line_revenue::DOUBLE AS line_revenue)
FROM {{clean_lines}}
