"""Brute-force DuckDB reference queries that return the same rows as the exact corpus reports."""

from string import ascii_lowercase, ascii_uppercase

_LOWERCASE_TEXT = (
    f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
)

BENCHMARK_HITS = rf"""
WITH docs AS (
    SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), items AS (
    SELECT item_id, regexp_extract_all({_LOWERCASE_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words,
           least(len(words), 10) AS width
    FROM benchmark
), windows AS (
    SELECT item_id::VARCHAR AS item_id, width,
           unnest([array_to_string(words[i:i + width - 1], ' ')
                   FOR i IN range(1, len(words) - width + 2)]) AS phrase
    FROM items WHERE width > 0
), phrases AS (
    SELECT doc_id, unnest(range(1, len(words) - width + 2)) AS first_word,
           unnest([array_to_string(words[i:i + width - 1], ' ')
                   FOR i IN range(1, len(words) - width + 2)]) AS phrase
    FROM docs JOIN (SELECT DISTINCT width FROM windows) ON width <= len(words)
), hit_words AS (
    SELECT doc_id, item_id, unnest(range(first_word, first_word + width)) AS word
    FROM phrases JOIN windows USING (phrase)
), hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS item_ids
    FROM hit_words GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(item_ids, '')) AS items_sha256, hits.doc_id IS NOT NULL AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)"""

JACCARD_COMPONENTS = rf"""
WITH RECURSIVE docs AS (
    SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT}, '[^\x20\x09-\x0D]+') AS words FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest([array_to_string(words[i:i + 2], ' ')
                                    FOR i IN range(1, greatest(len(words) - 1, 2))]) AS shingle
    FROM docs WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS size FROM docs LEFT JOIN shingles USING (doc_id) GROUP BY ALL
), pairs AS (
    SELECT a.doc_id, b.doc_id AS other_id, count(*) AS shared
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id != b.doc_id GROUP BY ALL
), links AS MATERIALIZED (
    SELECT pairs.doc_id, other_id
    FROM pairs JOIN sizes a ON a.doc_id = pairs.doc_id JOIN sizes b ON b.doc_id = other_id
    WHERE 100 * shared >= 90 * (a.size + b.size - shared)
), reached(doc_id, other_id) AS (
    SELECT doc_id, doc_id FROM docs
    UNION
    SELECT reached.doc_id, links.other_id FROM reached JOIN links ON links.doc_id = reached.other_id
)
SELECT doc_id, size AS n_shingles,
       (SELECT min(other_id) FROM reached WHERE reached.doc_id = sizes.doc_id) AS component_id,
       (SELECT count(*) FROM links WHERE links.doc_id = sizes.doc_id) AS n_links
FROM sizes"""
