-- uses: document_words
-- Classes of documents linked by a similarity of 0.8 or more between their four-word shingles, from all pairs.
WITH RECURSIVE shingles AS (
    SELECT DISTINCT doc_id, array_to_string(lowered[start:start + 3], ' ') AS shingle
    FROM (SELECT doc_id, lowered, unnest(range(1, greatest(len(lowered) - 2, 2))) AS start FROM document_words)
    WHERE len(lowered) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM document_words LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), links AS (
    SELECT one, other
    FROM (
        SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
        FROM shingles a JOIN shingles b USING (shingle)
        GROUP BY ALL
    ) JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * common >= 80 * (a.n_shingles + b.n_shingles - common)
), reached AS (
    SELECT doc_id, doc_id AS target FROM sizes
    UNION
    SELECT doc_id, other FROM reached JOIN links ON target = one
)
SELECT doc_id, n_shingles, min(target) AS component_id, doc_id = min(target) AS kept
FROM sizes JOIN reached USING (doc_id)
GROUP BY doc_id, n_shingles
