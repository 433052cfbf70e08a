-- DuckDB's levenshtein counts bytes, so the other characters are first replaced by unused ASCII ones.
WITH goods AS (FROM products WHERE is_product = 1 AND description <> ''),
used AS (SELECT DISTINCT unnest(regexp_extract_all(description, '(?s).')) AS letter FROM goods),
texts AS (
    SELECT stock_code,
           translate(description,
                     (SELECT coalesce(string_agg(letter, ''), '') FROM used WHERE unicode(letter) > 127),
                     (SELECT string_agg(chr(range::INTEGER), '') FROM range(1, 128)
                      WHERE range NOT IN (SELECT unicode(letter) FROM used))) AS text
    FROM goods
)
SELECT a.stock_code AS code_a, b.stock_code AS code_b, levenshtein(a.text, b.text) AS edit_distance
FROM (SELECT *, length(text) + unnest([-2, -1, 0, 1, 2]) AS other_length FROM texts) AS a
JOIN texts AS b ON length(b.text) = a.other_length AND a.stock_code < b.stock_code
WHERE edit_distance <= 2
