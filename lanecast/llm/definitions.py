"""DuckDB reference queries for validating the Spark implementations that SQL can express."""

TOP_K_SEARCH_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT query.vec_id AS query_id, candidate.vec_id,
        list_inner_product(query.vector, candidate.vector)::BIGINT AS score
    FROM vectors AS query JOIN vectors AS candidate ON query.vec_id <> candidate.vec_id
    WHERE query.vec_id % 100 = 0
)
SELECT query_id,
    (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank,
    vec_id, score
FROM scores
QUALIFY rank <= 10
"""

SUBSTRING_DEDUP_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT DISTINCT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT doc_id, place, list(word) OVER ahead AS passage
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
), repeats AS (
    SELECT doc_id, place FROM windows
    WHERE len(passage) = 20
    QUALIFY row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1
), kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM words ANTI JOIN (SELECT doc_id, unnest(range(place, place + 20)) AS place FROM repeats)
        USING (doc_id, place)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(kept.text, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (doc_id)
"""

SOURCE_DIVERGENCE_SQL = r"""
WITH texts AS (
    SELECT coalesce(lang, '') AS lang, coalesce(source, '') AS source, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x40\x5B-\x60\x7B-\x7F]+') AS terms
    FROM documents
), kept AS (
    SELECT lang, term FROM (SELECT lang, unnest(list_distinct(terms)) AS term FROM texts)
    GROUP BY ALL HAVING count(*) >= 10
), sources AS (
    SELECT DISTINCT lang, source FROM texts
), counts AS (
    SELECT lang, source, term, coalesce(n, 0)::HUGEINT AS n
    FROM sources JOIN kept USING (lang) LEFT JOIN (
        SELECT lang, source, term, count(*) AS n
        FROM (SELECT lang, source, unnest(terms) AS term FROM texts) GROUP BY ALL
    ) USING (lang, source, term)
), source_shares AS (
    SELECT *, 1 + 1000000000 * (n + 2) // sum(n + 2) OVER (PARTITION BY lang, source) AS p
    FROM counts
), language_shares AS (
    SELECT lang, term,
        1 + 1000000000 * (sum(n) + 2) // sum(sum(n) + 2) OVER (PARTITION BY lang) AS q
    FROM counts GROUP BY lang, term
), pair_sums AS (
    SELECT lang, own.source, other.source AS item,
        sum((own.p - other.p) * (own.p - other.p) // (own.p + other.p)) AS value
    FROM source_shares AS own JOIN source_shares AS other USING (lang, term)
    GROUP BY ALL
), parts AS (
    SELECT lang, source, 'pair' AS part, item, coalesce(value, 0) AS value
    FROM sources JOIN (SELECT lang, source AS item FROM sources) USING (lang)
        LEFT JOIN pair_sums USING (lang, source, item)
    WHERE item <> source
    UNION ALL
    SELECT lang, source, 'term', term, (p - q) * (p - q) // (p + q)
    FROM source_shares JOIN language_shares USING (lang, term)
    WHERE n > 0 AND p > q
)
SELECT lang, source, part, item, value::BIGINT AS value,
    (row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item))::INTEGER AS rank
FROM parts
QUALIFY part = 'pair' OR rank <= 10
"""
