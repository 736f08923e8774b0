"""DuckDB reference queries that the tests use to verify the text jobs' output, where it can be expressed in SQL."""

QUALITY_COUNTS = r"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS text, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(coalesce(text, ''), chr(10))
            IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), windows AS (
    SELECT doc_id, start, count(*) OVER (PARTITION BY doc_id, words[start:start + 7]) AS copies
    FROM texts, unnest(range(1, len(words) - 6)) AS starts(start)
), repeats AS (
    SELECT doc_id, count(DISTINCT start + step) AS n_words
    FROM windows, range(8) AS steps(step) WHERE copies > 1 GROUP BY ALL
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(repeats.n_words, 0) AS n_repeat_words,
       len(words) < 20 OR 100 * n_repeat_words > 30 * len(words) AS base_failed
FROM texts LEFT JOIN repeats USING (doc_id)
"""

_ALPHANUMERIC_WORDS = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
)"""

BENCHMARK_LEAKS = f"""
WITH texts AS (SELECT doc_id, {_ALPHANUMERIC_WORDS} AS words FROM documents),
items AS (
    SELECT item_id::VARCHAR AS item_id, {_ALPHANUMERIC_WORDS} AS words, least(len(words), 10) AS size FROM benchmark
), windows AS (
    SELECT item_id, size, words[start:start + size - 1] AS phrase
    FROM items, unnest(range(1, len(words) - size + 2)) AS starts(start) WHERE size > 0
), phrases AS (
    SELECT doc_id, start, words[start:start + size - 1] AS phrase
    FROM texts, (SELECT DISTINCT size FROM windows), unnest(range(1, len(words) - size + 2)) AS starts(start)
), hits AS (
    SELECT doc_id, count(DISTINCT start + step) AS n_hit, list_sort(list(DISTINCT item_id)) AS item_ids
    FROM phrases JOIN windows USING (phrase), unnest(range(size)) AS steps(step) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(hits.n_hit, 0) AS n_hit, coalesce(len(item_ids), 0) AS n_items,
       sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
"""

BASE_LICENSE_MATCHES = f"""
WITH texts AS (SELECT doc_id, {_ALPHANUMERIC_WORDS} AS words FROM documents),
phrases(label, phrase) AS (
    VALUES ('mit', ['under', 'the', 'mit', 'license']), ('apache-2', ['apache', 'license', 'version', '2']),
           ('cc-by-nc', ['cc', 'by', 'nc'])
), places AS (
    SELECT doc_id, label, start FROM texts, phrases, unnest(range(len(words))) AS starts(start)
    WHERE words[start + 1:start + len(phrase)] = phrase
)
SELECT doc_id, any_value(len(words)) AS n_words, count(start) AS n_base, min(start) AS first_word,
       max(start) AS last_word, coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM texts LEFT JOIN places USING (doc_id) GROUP BY doc_id
"""

MATCHING_SITE_RULES = """
WITH parts AS (
    SELECT page_id, regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path, translate(
        regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    ) AS host FROM pages
), rules(site, prefix) AS (VALUES ('net', '/'), ('example.net', '/en/'), ('example.com', '/de/'), ('org', '/fr/'))
SELECT page_id, host, path, arg_max(site || prefix, length(site || prefix)) AS rule
FROM parts LEFT JOIN rules ON ends_with('.' || host, '.' || site) AND starts_with(path, prefix) GROUP BY ALL
"""

SOURCE_DIVERGENCES = r"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
), uses AS (
    SELECT doc, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM docs
), vocabulary AS (
    SELECT lang, term, 1 + 1000000000::HUGEINT * (count(*) + 2) // sum(count(*) + 2) OVER (PARTITION BY lang) AS q
    FROM uses GROUP BY lang, term HAVING count(DISTINCT doc) >= 10
), sources AS (SELECT DISTINCT lang, source FROM docs),
shares AS (
    SELECT lang, source, term, q, count(doc) AS n,
           1 + 1000000000::HUGEINT * (count(doc) + 2) // sum(count(doc) + 2) OVER (PARTITION BY lang, source) AS p
    FROM sources JOIN vocabulary USING (lang) LEFT JOIN uses USING (lang, source, term) GROUP BY lang, source, term, q
), distances AS (
    SELECT lang, own.source, other.source AS item, sum((own.p - other.p) * (own.p - other.p) // (own.p + other.p)) AS f
    FROM shares AS own JOIN shares AS other USING (lang, term) GROUP BY ALL
), items AS (
    SELECT lang, source, 'pair' AS part, item, coalesce(f, 0) AS f
    FROM sources JOIN sources AS others(lang, item) USING (lang) LEFT JOIN distances USING (lang, source, item)
    WHERE source != item
    UNION ALL
    SELECT lang, source, 'term', term, (p - q) * (p - q) // (p + q) FROM shares WHERE n > 0 AND p > q
)
SELECT lang, source, part, item, f::BIGINT AS value,
       (row_number() OVER (PARTITION BY lang, source, part ORDER BY f DESC, item))::INT AS rank
FROM items QUALIFY part = 'pair' OR rank <= 10
"""

_ASSIGNMENT_CTE = """
assigned_{0} AS MATERIALIZED (
    SELECT vec_id, cluster, sum((x - centre) * (x - centre)) AS distance
    FROM points JOIN centroids_{0} USING (place) GROUP BY vec_id, cluster
    QUALIFY row_number() OVER (PARTITION BY vec_id ORDER BY distance, cluster) = 1
)"""
_CENTROID_UPDATE_CTE = """
centroids_{1} AS MATERIALIZED (
    SELECT cluster, place, coalesce((total - (total % n + n) % n) // n, centre) AS centre
    FROM centroids_{0} LEFT JOIN (
        SELECT cluster, place, sum(x) AS total, count(*) AS n FROM assigned_{0} JOIN points USING (vec_id) GROUP BY ALL
    ) USING (cluster, place)
)"""

EMBEDDING_CLUSTERS = f"""
WITH points AS (
    SELECT vec_id, generate_subscripts(embedding, 1) AS place, floor(64 * unnest(embedding)::DOUBLE)::HUGEINT AS x
    FROM embeddings WHERE len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64
), centroids_0 AS (
    SELECT dense_rank() OVER (ORDER BY sha256('1:' || vec_id)) - 1 AS cluster, place, x AS centre
    FROM points QUALIFY cluster < 16
), {"".join(f"{_ASSIGNMENT_CTE},{_CENTROID_UPDATE_CTE},".format(step, step + 1) for step in range(3))} {_ASSIGNMENT_CTE.format(3)}
SELECT vec_id, cluster::INT AS cluster, distance::BIGINT AS distance,
       (sum(distance) OVER (PARTITION BY cluster))::BIGINT AS cluster_inertia,
       (sum(distance) OVER ())::BIGINT AS inertia, centroid_sha256
FROM assigned_3 JOIN (
    SELECT cluster, sha256(string_agg(centre, ',' ORDER BY place)) AS centroid_sha256 FROM centroids_3 GROUP BY ALL
) USING (cluster)
"""
