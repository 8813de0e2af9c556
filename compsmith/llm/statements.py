"""Simple DuckDB reference SQL that defines the expected results of some of the queries."""

from string import ascii_lowercase, ascii_uppercase

_LOWERED = f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
_COMPONENTS = """
reached(id, other) AS (
    SELECT id, id FROM links
    UNION
    SELECT reached.id, links.other FROM reached JOIN links ON links.id = reached.other
), components AS (
    SELECT id, min(other) AS least_id FROM reached GROUP BY id
), link_counts AS (
    SELECT id, count(*) AS links FROM links GROUP BY id
)"""

EMBEDDING_DUPLICATES = f"""
WITH RECURSIVE usable AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
      AND len([x FOR x IN embedding IF x <> 0]) > 0
), links AS (
    SELECT one.vec_id AS id, two.vec_id AS other
    FROM usable AS one JOIN usable AS two USING (label)
    WHERE one.vec_id <> two.vec_id AND list_cosine_similarity(one.vector, two.vector) >= 0.93
), {_COMPONENTS}
SELECT vec_id, coalesce(links, 0) AS n_links, coalesce(least_id, vec_id) AS component_id,
       vec_id = component_id AS kept
FROM embeddings LEFT JOIN (components JOIN link_counts USING (id)) ON id = vec_id
"""

JACCARD_COMPONENTS = rf"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all({_LOWERED}, '[^\x20\x09-\x0D]+') AS words FROM documents
), numbered AS (
    SELECT doc_id, len(words) AS size, unnest(words) AS word,
           unnest(range(len(words))) AS place
    FROM split
), shingles AS (
    SELECT DISTINCT doc_id,
           concat_ws(' ', word, lead(word) OVER in_order, lead(word, 2) OVER in_order) AS shingle
    FROM numbered
    WINDOW in_order AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place = 0 OR place + 3 <= size
), sizes AS (
    SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id
), links AS (
    SELECT id, other
    FROM (
        SELECT one.doc_id AS id, two.doc_id AS other, count(*) AS common
        FROM shingles AS one JOIN shingles AS two USING (shingle)
        WHERE one.doc_id <> two.doc_id
        GROUP BY ALL
    )
    JOIN sizes AS one ON one.doc_id = id
    JOIN sizes AS two ON two.doc_id = other
    WHERE 100 * common >= 90 * (one.size + two.size - common)
), {_COMPONENTS}
SELECT doc_id, coalesce(size, 0) AS n_shingles, coalesce(least_id, doc_id) AS component_id,
       coalesce(links, 0) AS n_links
FROM documents
LEFT JOIN sizes USING (doc_id)
LEFT JOIN (components JOIN link_counts USING (id)) ON id = doc_id
"""

REPEATED_LINES = rf"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS text, unnest(range(len(parts))) AS number
    FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)
), compared AS (
    SELECT *, regexp_replace({_LOWERED}, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS form
    FROM lines
), judged AS (
    SELECT *, length(form) >= 10 AND doc_id > min(doc_id) OVER (PARTITION BY form) AS dropped
    FROM compared
)
SELECT doc_id, count(*) AS n_lines, count_if(dropped)::BIGINT AS n_dropped,
       sha256(coalesce(string_agg(text, chr(10) ORDER BY number) FILTER (NOT dropped), ''))
           AS kept_sha256
FROM judged
GROUP BY doc_id
"""
