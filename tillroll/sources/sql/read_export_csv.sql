SELECT file_no, record_no,
       fields[list_position(header, 'InvoiceNo')] AS invoice_no,
       fields[list_position(header, 'StockCode')] AS stock_code,
       fields[list_position(header, 'Description')] AS description,
       fields[list_position(header, 'Quantity')] AS quantity,
       fields[list_position(header, 'InvoiceDate')] AS invoice_date,
       fields[list_position(header, 'UnitPrice')] AS unit_price,
       fields[list_position(header, 'CustomerID')] AS customer_id,
       fields[list_position(header, 'Country')] AS country
FROM {{csv_records}}
WHERE accepted AND record_no > 0 AND len(fields) = 8
