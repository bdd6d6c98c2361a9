"""DuckDB versions of the parts of the corpus queries that can be expressed in SQL."""

_LOWER = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'"

RULE_VERDICTS_SQL = f"""
WITH rule(verdict, host, path) AS (
    VALUES ('allow', 'org', '/'), ('block', 'example.org', '/es/'), ('block', 'example.org', '/en/1'),
           ('allow', 'com', '/fr/'), ('block', 'com', '/de/')
), page AS (
    SELECT page_id, translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1), {_LOWER}) AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, page.host, page.path, rule.host || rule.path AS rule, verdict
FROM page LEFT JOIN rule ON ends_with('.' || page.host, '.' || rule.host) AND starts_with(page.path, rule.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule.host || rule.path) DESC) = 1
"""

NAMED_LICENSES_SQL = rf"""
WITH doc AS (
    SELECT doc_id,
           regexp_extract_all(translate(coalesce(text, ''), {_LOWER}), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), word AS (
    SELECT doc_id, unnest(range(len(words))) AS place, unnest(words) AS word FROM doc
), named AS (
    SELECT doc_id, place,
           CASE WHEN word IN ('mit', 'apache') AND lead(word) OVER onward = 'license' THEN word
                WHEN word = 'general' AND lead(word) OVER onward = 'public' AND lead(word, 2) OVER onward = 'license'
                THEN 'gpl' END AS label
    FROM word WINDOW onward AS (PARTITION BY doc_id ORDER BY place) QUALIFY label IS NOT NULL
)
SELECT doc_id, any_value(len(words)) AS n_words, count(place) AS n_base, min(place) AS first_word,
       max(place) AS last_word, coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM doc LEFT JOIN named USING (doc_id) GROUP BY doc_id
"""
