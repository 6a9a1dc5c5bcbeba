-- uses: document_words
-- The counts behind the two fixed quality rules.
WITH windows AS (
    SELECT doc_id, start, count(*) OVER (PARTITION BY doc_id, words[start:start + 7]) AS copies
    FROM (SELECT doc_id, words, unnest(range(1, len(words) - 6)) AS start FROM document_words)
), repeated AS (
    SELECT doc_id, count(DISTINCT place) AS words
    FROM (SELECT doc_id, unnest(range(start, start + 8)) AS place FROM windows WHERE copies > 1)
    GROUP BY doc_id
), lined AS (
    SELECT *, [line FOR line IN string_split(text, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM document_words
)
SELECT doc_id, len(lined.words) AS n_words,
       length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(repeated.words, 0) AS n_repeat_words,
       n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM lined LEFT JOIN repeated USING (doc_id)
