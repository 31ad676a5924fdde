-- The counts behind the fixed quality rules, and whether a document fails those.
WITH split AS (
    SELECT row_number() OVER () AS row, doc_id, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
           list_filter(string_split(coalesce(text, ''), chr(10)),
                       lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), words AS (
    SELECT row, unnest(words) AS word, generate_subscripts(words, 1) AS position FROM split
), windows AS (
    SELECT row, position, word || ' ' || lead(word) OVER along || ' ' || lead(word, 2) OVER along AS content
    FROM words
    WINDOW along AS (PARTITION BY row ORDER BY position)
), repeated AS (
    SELECT row, position FROM windows WHERE content IS NOT NULL QUALIFY count(*) OVER (PARTITION BY row, content) > 1
), covered AS (
    SELECT row, count(DISTINCT position) AS n_repeat_words
    FROM (SELECT row, position + unnest([0, 1, 2]) AS position FROM repeated)
    GROUP BY row
)
SELECT doc_id,
       len(words) AS n_words,
       length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(covered.n_repeat_words, 0) AS n_repeat_words,
       n_words < 50 OR 100 * coalesce(covered.n_repeat_words, 0) > 50 * n_words AS base_failed
FROM split LEFT JOIN covered USING (row)
