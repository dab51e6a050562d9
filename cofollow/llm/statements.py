"""DuckDB reference SQL for the queries whose results can be expressed in plain SQL."""

DECONTAMINATION_SQL = r"""
WITH texts AS (
    SELECT 'document' AS role, row_number() OVER () AS row_no, doc_id AS id, text FROM documents
    UNION ALL SELECT 'item', 0, item_id, text FROM benchmark
), split AS MATERIALIZED (
    SELECT role, row_no, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), windows AS MATERIALIZED (
    SELECT id AS item_id, width, unnest(list_transform(
        range(1, len(words) - width + 2), lambda i: array_to_string(words[i : i + width - 1], ' '))) AS passage
    FROM (SELECT *, least(10, len(words)) AS width FROM split WHERE role = 'item' AND len(words) > 0)
), placed AS (
    SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split WHERE role = 'document'
), ahead AS (
    SELECT row_no, place,
        list(word) OVER (PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS words
    FROM placed
), passages AS (
    SELECT row_no, place, width, array_to_string(words[1 : width], ' ') AS passage
    FROM ahead JOIN (SELECT DISTINCT width FROM windows) ON len(words) >= width
), hits AS (
    SELECT row_no, count(DISTINCT hit) AS n_hit, list_sort(list_distinct(list(item_id::VARCHAR))) AS items
    FROM (SELECT row_no, item_id, unnest(range(place, place + width)) AS hit
          FROM passages JOIN windows USING (width, passage))
    GROUP BY row_no
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM split LEFT JOIN hits USING (row_no) WHERE role = 'document'
"""

EMBEDDING_DEDUP_SQL = """
WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, vec_id, label, embedding::DOUBLE[] AS vector FROM embeddings
), usable AS MATERIALIZED (
    SELECT * FROM numbered
    WHERE len(list_filter(vector, lambda x: isfinite(x))) = len(vector)
      AND len(list_filter(vector, lambda x: x != 0)) > 0
), compared AS MATERIALIZED (
    SELECT a.row_no, b.row_no AS other, list_cosine_similarity(a.vector, b.vector) AS cosine
    FROM usable a JOIN usable b ON a.label = b.label AND len(a.vector) = len(b.vector) AND a.row_no != b.row_no
), links AS MATERIALIZED (
    SELECT row_no, other FROM compared WHERE cosine >= 0.98
), reached AS (
    SELECT row_no, vec_id FROM numbered
    UNION SELECT other, vec_id FROM reached JOIN links USING (row_no)
)
SELECT vec_id, coalesce(n_links, 0) AS n_links, component_id, coalesce(vec_id = component_id, false) AS kept
FROM numbered
JOIN (SELECT row_no, min(vec_id) AS component_id FROM reached GROUP BY row_no) USING (row_no)
LEFT JOIN (SELECT row_no, count(*) AS n_links FROM links GROUP BY row_no) USING (row_no)
"""
