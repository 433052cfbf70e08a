-- All of language_model_scores but the attention model's own score. The empty word is a text's end.
WITH tokens AS (
    SELECT doc_id, crc32(doc_id::VARCHAR) % 10 = 0 AS held_out, unnest(list_append(words, '')) AS word
    FROM {{document_words}}
), counts AS (
    SELECT word, count(*) AS count FROM tokens WHERE NOT held_out GROUP BY word
), totals AS (
    SELECT coalesce(sum(count), 0)::BIGINT AS train_tokens, count(*) AS vocabulary FROM counts
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(count) AS n_known, train_tokens,
       fsum(log10((coalesce(count, 0) + 0.1::DOUBLE) / (train_tokens + 0.1::DOUBLE * (vocabulary + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (word), totals
GROUP BY doc_id, held_out, train_tokens
