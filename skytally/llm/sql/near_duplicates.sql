-- uses: document_words
WITH RECURSIVE shingle_sets AS (
    SELECT doc_id, list_distinct(list_transform(
        range(greatest(len(words) - 2, least(len(words), 1))),
        lambda n: array_to_string(words[n + 1:n + 3], ' ')
    )) AS shingles
    FROM document_words
), entries AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM shingle_sets
), links AS MATERIALIZED (
    SELECT a.doc_id AS source, b.doc_id AS target
    FROM entries a JOIN entries b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM shingle_sets
    UNION
    SELECT doc_id, target FROM reached JOIN links ON other = source
)
SELECT doc_id, any_value(len(shingles)) AS n_shingles, min(other) AS component_id,
       doc_id = min(other) AS kept
FROM shingle_sets JOIN reached USING (doc_id)
GROUP BY doc_id
