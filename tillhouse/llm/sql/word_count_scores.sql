-- Each document's log10 probability by add-one counts of the tokens in the documents that are not `held_out`.
-- The empty token stands for the end of a text.
WITH split AS (
    SELECT row_number() OVER () AS row, doc_id, held_out,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
), tokens AS (
    SELECT row, doc_id, held_out, unnest(list_append(regexp_extract_all(text, '[^\x20\x09-\x0D]+'), '')) AS token
    FROM split
), counts AS (
    SELECT token, count(*) AS times FROM tokens WHERE NOT held_out GROUP BY token
), totals AS (
    SELECT coalesce(sum(times), 0)::BIGINT AS train_tokens, count(*) AS distinct_tokens FROM counts
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(times) AS n_known,
       (SELECT train_tokens FROM totals) AS train_tokens,
       sum(log10((coalesce(times, 0) + 1) / (SELECT train_tokens + distinct_tokens + 1 FROM totals))) AS base_score
FROM tokens LEFT JOIN counts USING (token)
GROUP BY row, doc_id, held_out
