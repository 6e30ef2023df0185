"""Brute-force DuckDB SQL reference implementations of text jobs. For small tables only."""

from string import ascii_lowercase, ascii_uppercase

_LOWERCASE_TEXT = (
    f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
)

NEAR_DUPLICATE_GROUPS = rf"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT}, '[^\x20\x09-\x0D]+') AS w FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest([
        array_to_string(w[i:i + 2], ' ') FOR i IN generate_series(1, greatest(len(w) - 2, 1))
    ]) AS shingle
    FROM words WHERE len(w) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n FROM words LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY ALL
), links AS (
    SELECT one, other
    FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared.n >= 90 * (a.n + b.n - shared.n)
), reached AS (
    SELECT doc_id, doc_id AS target FROM words
    UNION
    SELECT doc_id, other FROM reached JOIN links ON target = one
)
SELECT doc_id, n AS n_shingles, min(target) AS component_id,
    (SELECT count(*) FROM links WHERE one = doc_id) AS n_links
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n"""

_WORDS = rf"regexp_extract_all({_LOWERCASE_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

BENCHMARK_OVERLAP = f"""
WITH docs AS (
    SELECT doc_id, {_WORDS} AS w FROM documents
), items AS (
    SELECT item_id, {_WORDS} AS w, least(len(w), 10) AS n FROM benchmark
), windows AS (
    SELECT item_id, n, unnest([w[i:i + n - 1] FOR i IN generate_series(1, len(w) - n + 1)]) AS words
    FROM items WHERE n > 0
), runs AS (
    SELECT doc_id, unnest(generate_series(1, len(w) - n + 1)) AS start,
        unnest([w[i:i + n - 1] FOR i IN generate_series(1, len(w) - n + 1)]) AS words
    FROM docs, (SELECT DISTINCT n FROM windows)
), hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(start, start + n)) AS word
    FROM runs JOIN windows USING (words)
)
SELECT doc_id, any_value(len(w)) AS n_words, count(DISTINCT word) AS n_hit,
    count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    count(word) > 0 AS contaminated
FROM docs LEFT JOIN hits USING (doc_id) GROUP BY doc_id"""
