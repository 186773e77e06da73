"""Brute-force DuckDB reference implementations of ``queries``, for small tables only."""

import string

_LOWERCASE_TEXT = f"translate(coalesce(text, ''), '{string.ascii_uppercase}', '{string.ascii_lowercase}')"

BENCHMARK_OVERLAP = rf"""
WITH worded AS (
    SELECT *, regexp_extract_all({_LOWERCASE_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME FROM benchmark)
),
windows AS (
    SELECT item_id, width, array_to_string(words[start : start + width - 1], ' ') AS phrase
    FROM (
        SELECT *, least(len(words), 10) AS width,
            unnest(range(1, greatest(len(words) - 8, 2))) AS start
        FROM worded WHERE item_id IS NOT NULL AND len(words) > 0
    )
),
phrases AS (
    SELECT doc_id, unnest(range(1, len(words) - width + 2)) AS start,
        unnest([
            array_to_string(words[i : i + width - 1], ' ')
            FOR i IN range(1, len(words) - width + 2)
        ]) AS phrase
    FROM worded, (SELECT DISTINCT width FROM windows) WHERE doc_id IS NOT NULL
),
hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
        array_to_string(list_sort(list(DISTINCT item_id::VARCHAR)), ',') AS items
    FROM (
        SELECT doc_id, item_id, unnest(range(start, start + width)) AS word
        FROM phrases JOIN windows USING (phrase)
    )
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256, items IS NOT NULL AS contaminated
FROM worded LEFT JOIN hits USING (doc_id) WHERE doc_id IS NOT NULL
"""

NEAR_DUPLICATE_GROUPS = rf"""
WITH RECURSIVE sets AS (
    SELECT doc_id, IF(len(words) = 0, [], list_distinct([
        array_to_string(words[i : i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))
    ])) AS shingles
    FROM (SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT}, '[^\x20\x09-\x0D]+') AS words FROM documents)
),
postings AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS (
    SELECT a.doc_id AS a, b.doc_id AS b FROM postings a JOIN postings b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))
),
reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM sets UNION SELECT doc_id, b FROM reach JOIN links ON a = reached
)
SELECT doc_id, len(shingles) AS n_shingles, component_id, doc_id = component_id AS kept
FROM sets JOIN (SELECT doc_id, min(reached) AS component_id FROM reach GROUP BY ALL) USING (doc_id)
"""
