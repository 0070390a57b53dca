"""DuckDB reference implementations of the corpus queries that can be expressed in SQL."""

URL_FILTER_SQL = """
WITH rules(verdict, host, path) AS (
    VALUES ('allow', 'com', '/'), ('block', 'example.com', '/en/'),
           ('allow', 'www.example.com', '/en/'), ('block', 'net', '/es/'), ('block', 'net', '/fr/')
), parts AS (
    SELECT row_number() OVER () AS number, page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, p.host, p.path, r.host || r.path AS rule, coalesce(r.verdict, 'allow') AS verdict
FROM parts p
LEFT JOIN rules r ON ends_with('.' || p.host, '.' || r.host) AND starts_with(p.path, r.path)
QUALIFY row_number() OVER (PARTITION BY number ORDER BY length(r.host || r.path) DESC) = 1
"""

SUBSTRING_DEDUP_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), places AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT *, string_agg(word, ' ') OVER ahead AS phrase, count(*) OVER ahead AS width
    FROM places
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
), repeats AS (
    SELECT doc_id, place, word,
           width = 20 AND rank() OVER (PARTITION BY phrase ORDER BY doc_id, place) > 1 AS again
    FROM windows
), kept AS (
    SELECT doc_id, place, word FROM repeats
    QUALIFY NOT bool_or(again) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING)
), rest AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM kept GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(text, '')) AS kept_sha256
FROM texts LEFT JOIN rest USING (doc_id)
"""
