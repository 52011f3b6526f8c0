WITH RECURSIVE numbered AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS length
    FROM document_words
), runs AS (
    SELECT doc_id, concat_ws(' ', word, lead(word) OVER onward, lead(word, 2) OVER onward) AS shingle
    FROM numbered
    WINDOW onward AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place <= greatest(length - 2, 1)
), sets AS (
    SELECT doc_id, shingle, count(*) OVER (PARTITION BY doc_id) AS size FROM (SELECT DISTINCT * FROM runs)
), links AS (
    SELECT one.doc_id, other.doc_id AS other_id
    FROM sets AS one JOIN sets AS other USING (shingle)
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 100 * count(*) >= 90 * (one.size + other.size - count(*))
), reachable(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT reachable.doc_id, other_id FROM reachable JOIN links ON reached = links.doc_id
)
SELECT doc_id, coalesce(max(size), 0) AS n_shingles, min(reached) AS component_id,
    coalesce(max(others), 0) AS n_links
FROM reachable
LEFT JOIN (SELECT DISTINCT doc_id, size FROM sets) USING (doc_id)
LEFT JOIN (SELECT doc_id, count(*) - 1 AS others FROM links GROUP BY doc_id) USING (doc_id)
GROUP BY doc_id
