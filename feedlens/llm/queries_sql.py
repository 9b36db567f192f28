"""Brute-force DuckDB SQL reference implementations for some of the queries in ``queries``."""


def _connected_components_sql(node_table: str, id_col: str) -> str:
    """Build CTEs that label each node with the smallest id reachable over the symmetric edges ``links(a, b)``."""
    return f"""
reached(id, other) AS (
    SELECT {id_col}, {id_col} FROM {node_table}
    UNION SELECT id, b FROM reached JOIN links ON a = other
),
components AS (SELECT id AS {id_col}, min(other) AS component_id FROM reached GROUP BY id)"""


FINITE_VECTORS = """
finite AS (
    SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
)"""

EMBEDDING_DUPLICATES = f"""
WITH RECURSIVE {FINITE_VECTORS},
directed AS (SELECT * FROM finite WHERE list_dot_product(vector, vector) > 0),
links AS (
    SELECT x.vec_id AS a, y.vec_id AS b FROM directed x JOIN directed y ON x.vec_id <> y.vec_id
    WHERE list_cosine_similarity(x.vector, y.vector) >= 0.95
),
{_connected_components_sql("embeddings", "vec_id")}
SELECT vec_id, (SELECT count(*) FROM links WHERE a = vec_id) AS n_links, component_id, vec_id = component_id AS kept
FROM components
"""

NEAREST_VECTORS = f"""
WITH {FINITE_VECTORS},
steps AS (SELECT vec_id, list_transform(vector, lambda x: floor(256 * x)) AS vector FROM finite),
scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.vector, c.vector)::BIGINT AS score
    FROM steps q JOIN steps c ON q.vec_id <> c.vec_id WHERE q.vec_id % 50 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
FROM scored QUALIFY rank <= 5
"""

DOCUMENT_DUPLICATES = rf"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
),
placed AS (SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
shingles AS (
    SELECT DISTINCT doc_id,
        concat_ws(' ', word, lead(word) OVER w, lead(word, 2) OVER w, lead(word, 3) OVER w) AS shingle
    FROM placed WINDOW w AS (PARTITION BY doc_id ORDER BY place) QUALIFY place <= greatest(n - 3, 1)
),
sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
common AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS shared FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL
),
links AS (
    SELECT a, b FROM common JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * shared >= 80 * (x.n_shingles + y.n_shingles - shared)
),
{_connected_components_sql("documents", "doc_id")}
SELECT doc_id, n_shingles, component_id, doc_id = component_id AS kept FROM sizes JOIN components USING (doc_id)
"""

# The columns of ``license_labels`` that do not depend on the signature rules.
BASE_LICENSES = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM documents
),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS place FROM split),
found AS (
    SELECT doc_id, place, CASE
        WHEN word IN ('mit', 'apache') AND lead(word) OVER w = 'license' THEN word
        WHEN word = 'general' AND lead(word) OVER w = 'public' AND lead(word, 2) OVER w = 'license' THEN 'gpl'
    END AS label
    FROM placed WINDOW w AS (PARTITION BY doc_id ORDER BY place) QUALIFY label IS NOT NULL
)
SELECT doc_id, n_words, count(label) AS n_base, min(place) AS first_word, max(place) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM (SELECT doc_id, len(words) AS n_words FROM split) LEFT JOIN found USING (doc_id) GROUP BY doc_id, n_words
"""
