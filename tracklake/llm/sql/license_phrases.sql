WITH texts AS (
    SELECT doc_id, regexp_extract_all(array_to_string(words, ' '), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM document_words
), phrases(label, phrase) AS (
    VALUES ('mit', ['under', 'the', 'mit', 'license']),
        ('apache-2', ['apache', 'license', 'version', '2']),
        ('cc-by-nc', ['cc', 'by', 'nc'])
), numbered AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS place FROM texts
), runs AS (
    SELECT doc_id, place, word, list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN 0 PRECEDING AND 3 FOLLOWING) AS run
    FROM numbered
), places AS (
    SELECT doc_id, place, label FROM runs JOIN phrases ON word = phrase[1] AND run[1:len(phrase)] = phrase
)
SELECT doc_id, coalesce(max(len(words)), 0) AS n_words, count(place) AS n_base,
    min(place) AS first_word, max(place) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM texts LEFT JOIN places USING (doc_id)
GROUP BY doc_id
