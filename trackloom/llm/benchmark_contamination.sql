-- Each benchmark item that a document contains, by joining all their five-word shingles, for DuckDB.
WITH texts AS (
    SELECT false AS is_item, doc_id AS id, text FROM documents
    UNION ALL
    SELECT true, item_id, text FROM benchmark
), split AS (
    SELECT is_item, id, regexp_extract_all(lower(text), '[\p{L}\p{N}\p{M}]+') AS words FROM texts
), words AS (
    SELECT is_item, id, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM split
), runs AS (
    SELECT is_item, id, place,
           list(word) OVER (PARTITION BY is_item, id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS run
    FROM words
), sought AS (
    SELECT id AS item_id, run, count(*) OVER (PARTITION BY id) AS item_shingles
    FROM runs
    WHERE is_item AND (len(run) = 5 OR place = 1)
    GROUP BY id, run
), held AS (
    SELECT DISTINCT id AS doc_id, unnest([run, run[:4], run[:3], run[:2], run[:1]]) AS run FROM runs WHERE NOT is_item
)
SELECT doc_id, item_id, item_shingles, count(*) AS shared_shingles, count(*) / item_shingles AS containment
FROM held JOIN sought USING (run)
GROUP BY doc_id, item_id, item_shingles
HAVING 100 * count(*) >= 80 * item_shingles
