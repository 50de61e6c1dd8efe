"""DuckDB reference implementations of the corpus queries that can be expressed in SQL."""

TEXTS_WITHOUT_BOILERPLATE = """
WITH lines AS (
    SELECT doc_id, source, line, place, trim(line, ' ' || chr(9) || chr(13)) AS bare
    FROM (
        SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
        FROM (SELECT doc_id, source, string_split(text, chr(10)) AS parts FROM documents)
    )
), sites AS (
    SELECT source, count(*) AS pages FROM documents GROUP BY source
), boilerplate AS (
    SELECT lines.source, bare
    FROM lines JOIN sites ON lines.source IS NOT DISTINCT FROM sites.source
    WHERE bare <> ''
    GROUP BY lines.source, bare, pages
    HAVING count(DISTINCT doc_id) >= 3 AND 1000 * count(DISTINCT doc_id) > pages
), cleaned AS (
    SELECT doc_id, count(boilerplate.bare) AS lines_dropped,
        coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (boilerplate.bare IS NULL), '')
            AS text
    FROM lines LEFT JOIN boilerplate
        ON lines.source IS NOT DISTINCT FROM boilerplate.source AND lines.bare = boilerplate.bare
    GROUP BY doc_id
)
SELECT doc_id, source, cleaned.text, coalesce(lines_dropped, 0) AS lines_dropped
FROM documents LEFT JOIN cleaned USING (doc_id)
"""

NEAREST_VECTORS = """
WITH vectors AS (
    SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT asked.vec_id AS query_id, found.vec_id,
        list_inner_product(asked.vector, found.vector)::BIGINT AS score
    FROM vectors AS asked JOIN vectors AS found ON asked.vec_id <> found.vec_id
    WHERE asked.vec_id % 20 = 0
)
SELECT query_id,
    (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank,
    vec_id, score
FROM scored
QUALIFY rank <= 20
"""
