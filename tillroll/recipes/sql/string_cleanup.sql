SELECT lower(trim(regexp_replace(country, '[\pZ\t-\r\x1c-\x1f\x85]+', ' ', 'g'))) AS name,
       count(DISTINCT country) AS spellings, count(*) AS row_count
FROM (SELECT coalesce(country, '') AS country FROM raw_export)
GROUP BY ALL
