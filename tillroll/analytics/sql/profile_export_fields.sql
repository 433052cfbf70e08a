SELECT field_name, unnest(profile)
FROM (
    SELECT {null_count: count(*) - count(COLUMNS(*)),
            blank_count: count(if(regexp_full_match(COLUMNS(*), '[\pZ\t-\r\x85]*'), 1, NULL)),
            padded_count: count(if(regexp_matches(COLUMNS(*), '^[\pZ\t-\r\x85]|[\pZ\t-\r\x85]$')
                                   AND regexp_matches(COLUMNS(*), '[^\pZ\t-\r\x85]'), 1, NULL)),
            distinct_count: count(DISTINCT COLUMNS(*)),
            max_length: coalesce(max(length(COLUMNS(*))), 0)}
    FROM (SELECT * EXCLUDE (src_seq) FROM raw_export)
) UNPIVOT (profile FOR field_name IN (COLUMNS(*)))
