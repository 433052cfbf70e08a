SELECT stock_code, description, count(*) AS votes, min(src_seq) AS first_src_seq,
       votes / sum(votes) OVER code AS vote_share,
       row_number() OVER (code ORDER BY votes DESC, first_src_seq) AS vote_rank
FROM {{clean_lines}}
GROUP BY stock_code, description
WINDOW code AS (PARTITION BY stock_code)
QUALIFY count(*) OVER code > 1
