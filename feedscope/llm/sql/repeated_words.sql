WITH words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM documents)
), windows AS (
    SELECT *, list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS phrase
    FROM words
), repeats AS (
    SELECT *, len(phrase) = 13 AND doc_id > min(doc_id) OVER (PARTITION BY phrase) AS starts_repeat
    FROM windows
), judged AS (
    SELECT *, bool_or(starts_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS is_removed
    FROM repeats
)
SELECT
    doc_id,
    count(word) AS n_words,
    count(*) FILTER (is_removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT is_removed), '')) AS kept_sha256
FROM documents
LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
