-- Every record of every file with its fields and its file's header. A physical line starts a record if an
-- even number of quotes precedes it. Record 0 is the header.
WITH lines AS (
    SELECT file_no, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
    FROM (SELECT file_no, string_split(csv_text, chr(10)) AS parts FROM export_files)
), marked AS (
    SELECT *, length(line) - length(replace(line, '"', '')) AS quotes,
           (sum(quotes) OVER (PARTITION BY file_no ORDER BY line_no) - quotes) % 2 = 0 AS opens
    FROM lines
), joined AS (
    SELECT file_no, opened, string_agg(line, chr(10) ORDER BY line_no) AS record_text
    FROM (SELECT *, sum(opens::INTEGER) OVER (PARTITION BY file_no ORDER BY line_no) AS opened FROM marked)
    GROUP BY ALL
), records AS (
    SELECT file_no, row_number() OVER (PARTITION BY file_no ORDER BY opened) - 1 AS record_no, record_text,
           [if(field[1] = '"', replace(field[2:-2], '""', '"'), field)
            FOR field IN regexp_extract_all(rtrim(record_text, chr(13)) || ',', '((?:"[^"]*")+|[^,]*),', 1)]
               AS fields
    FROM joined
    WHERE record_text NOT IN ('', chr(13))
)
SELECT *, first(fields) OVER (PARTITION BY file_no ORDER BY record_no) AS header,
       len(header) = 8 AND list_has_all(header, ['InvoiceNo', 'StockCode', 'Description', 'Quantity',
                                                 'InvoiceDate', 'UnitPrice', 'CustomerID', 'Country']) AS accepted
FROM records
