WITH lines AS (
    SELECT *, row_number() OVER (ORDER BY doc_id, number) AS id, list_distinct(regexp_extract_all(
        translate(line, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    )) AS words
    FROM (
        SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) - 1 AS number
        FROM (SELECT doc_id, string_split(text, chr(10)) AS lines FROM documents)
    )
), tokens AS (
    SELECT id, len(words) AS size, unnest(words) AS word FROM lines
), removed AS (
    SELECT DISTINCT later.id, true AS is_removed
    FROM tokens AS later
    JOIN tokens AS earlier USING (word)
    WHERE earlier.id < later.id AND 5 * least(later.size, earlier.size) >= 4 * greatest(later.size, earlier.size)
    GROUP BY later.id, earlier.id, later.size, earlier.size
    HAVING 5 * count(*) >= 4 * (later.size + earlier.size - count(*))
)
SELECT
    doc_id,
    count(line) AS n_lines,
    count(is_removed) AS n_removed,
    coalesce(string_agg(number::VARCHAR, ',' ORDER BY number) FILTER (is_removed), '') AS removed_lines,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (is_removed IS NULL), '')) AS kept_sha256
FROM documents
LEFT JOIN lines USING (doc_id)
LEFT JOIN removed USING (id)
GROUP BY doc_id
