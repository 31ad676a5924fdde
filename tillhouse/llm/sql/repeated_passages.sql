-- What is left of each document without the windows of 50 words that a document with a smaller id also holds.
WITH split AS (
    SELECT row_number() OVER () AS row, doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT row, doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS position FROM split
), windows AS (
    SELECT *, string_agg(word, ' ') OVER ahead AS content, count(*) OVER ahead = 50 AS is_whole
    FROM words
    WINDOW ahead AS (PARTITION BY row ORDER BY position ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
), judged AS (
    SELECT row, word, position,
           coalesce(is_whole AND min(doc_id) OVER (PARTITION BY content) < doc_id, false) AS repeats
    FROM windows
), kept AS (
    SELECT row, word, position FROM judged
    QUALIFY NOT bool_or(repeats) OVER (PARTITION BY row ORDER BY position ROWS 49 PRECEDING)
), rests AS (
    SELECT row, count(*) AS n_kept, string_agg(word, ' ' ORDER BY position) AS text FROM kept GROUP BY row
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(text, '')) AS kept_sha256
FROM split LEFT JOIN rests USING (row)
