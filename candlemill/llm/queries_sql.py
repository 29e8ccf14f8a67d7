"""Brute-force DuckDB reference implementations of the corpus queries expressible in SQL."""

NEAREST_VECTORS = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON c.vec_id <> q.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id,
    (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank,
    vec_id, score
FROM scored
QUALIFY rank <= 5
"""

_TERMS_SQL = r"""
regexp_extract_all(
    translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')
"""

BENCHMARK_MATCHES = f"""
WITH counts AS (
    SELECT doc_id, term, count(*) AS tf
    FROM (SELECT doc_id, unnest({_TERMS_SQL}) AS term FROM documents) GROUP BY ALL
), corpus AS (
    SELECT count(DISTINCT doc_id) AS n_docs, sum(tf) AS n_terms FROM counts
), postings AS (
    SELECT doc_id, term, tf, count(*) OVER (PARTITION BY term) AS df,
        floor(1000 * ln((2 * n_docs + 2) / (2 * df + 1)))::BIGINT AS w,
        10 + 90 * sum(tf) OVER (PARTITION BY doc_id) * n_docs // n_terms AS m
    FROM counts, corpus
), scored AS (
    SELECT item_id, doc_id, sum(w * (1000000000 * tf // (1000 * tf + 8 * m)))::BIGINT AS score
    FROM (SELECT DISTINCT item_id, unnest({_TERMS_SQL}) AS term FROM benchmark)
    JOIN postings USING (term)
    GROUP BY ALL
)
SELECT item_id,
    (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INTEGER AS rank,
    doc_id, score
FROM scored WHERE score > 0
QUALIFY rank <= 10
"""
