"""Brute-force DuckDB SQL equivalents of the near-duplicate queries.

The other queries rely on model training or hashing that cannot be expressed in SQL.
"""

_COMPONENTS_CTE = """
reached(node, target) AS (
    SELECT node, node FROM nodes
    UNION
    SELECT reached.node, partner FROM reached JOIN links ON links.node = target
),
components AS (SELECT node, min(target) AS component_id FROM reached GROUP BY node)"""

NEAR_DUPLICATE_DOCUMENTS_SQL = rf"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
),
nodes AS (
    SELECT doc_id AS node, list_distinct(
        [array_to_string(words[start + 1 : start + 3], ' ')
         FOR start IN range(greatest(len(words) - 2, least(len(words), 1)))]
    ) AS shingles
    FROM worded
),
held AS (SELECT node, len(shingles) AS size, unnest(shingles) AS shingle FROM nodes),
links AS (
    SELECT ours.node, theirs.node AS partner
    FROM held ours JOIN held theirs USING (shingle)
    GROUP BY ours.node, theirs.node, ours.size, theirs.size
    HAVING 100 * count(*) >= 85 * (ours.size + theirs.size - count(*))
),{_COMPONENTS_CTE}
SELECT node AS doc_id, len(shingles) AS n_shingles, component_id, node = component_id AS kept
FROM nodes JOIN components USING (node)
"""

NEAR_DUPLICATE_VECTORS_SQL = f"""
WITH RECURSIVE nodes AS (SELECT vec_id AS node, embedding::DOUBLE[] AS vector FROM embeddings),
directed AS MATERIALIZED (
    SELECT * FROM nodes
    WHERE len([x FOR x IN vector IF isfinite(x)]) = len(vector) AND len([x FOR x IN vector IF x <> 0]) > 0
),
links AS (
    SELECT ours.node, theirs.node AS partner
    FROM directed ours JOIN directed theirs
    ON ours.node <> theirs.node AND list_cosine_similarity(ours.vector, theirs.vector) >= 0.95
),{_COMPONENTS_CTE}
SELECT node AS vec_id, count(partner) AS n_links, component_id, node = component_id AS kept
FROM components LEFT JOIN links USING (node)
GROUP BY node, component_id
"""
