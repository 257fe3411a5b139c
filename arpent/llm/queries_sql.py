"""Brute-force DuckDB SQL reference implementations of some corpus jobs, used to verify their output in tests."""

from string import ascii_lowercase, ascii_uppercase

from arpent.functions.text import WHITE_SPACE

_LOWERED = f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
_NORMALIZED_WORDS = (
    rf"regexp_extract_all({_LOWERED}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

BENCHMARK_OVERLAP = f"""
WITH docs AS (SELECT doc_id, {_NORMALIZED_WORDS} AS words FROM documents),
items AS (SELECT item_id::varchar AS item, {_NORMALIZED_WORDS} AS words, least(len(words), 10) AS width FROM benchmark),
windows AS (
    SELECT item, width, unnest([array_to_string(words[i + 1:i + width], ' ') FOR i IN range(len(words) - width + 1)])
        AS phrase
    FROM items WHERE width > 0),
places AS (
    SELECT doc_id, width, unnest(range(len(words) - width + 1)) AS start,
        unnest([array_to_string(words[i + 1:i + width], ' ') FOR i IN range(len(words) - width + 1)]) AS phrase
    FROM (SELECT *, unnest((SELECT list(DISTINCT width) FROM windows)) AS width FROM docs)),
hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS listed
    FROM (SELECT doc_id, item, unnest(range(start, start + width)) AS word FROM places NATURAL JOIN windows)
    GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(listed, '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)
"""

NEAR_DUPLICATE_GROUPS = rf"""
WITH RECURSIVE docs AS (SELECT doc_id, regexp_extract_all({_LOWERED}, '[^\x20\x09-\x0D]+') AS words FROM documents),
shingles AS (
    SELECT DISTINCT doc_id,
        unnest([array_to_string(words[i + 1:i + 5], ' ') FOR i IN range(greatest(len(words) - 4, 1))]) AS shingle
    FROM docs WHERE len(words) > 0),
sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM docs LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
sized AS (FROM shingles JOIN sizes USING (doc_id)),
links AS (
    SELECT a.doc_id AS a, b.doc_id AS b FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.n_shingles, b.n_shingles
    HAVING 100 * count(*) >= 80 * (a.n_shingles + b.n_shingles - count(*))),
reached(doc_id, other) AS (SELECT doc_id, doc_id FROM docs UNION SELECT doc_id, b FROM reached JOIN links ON other = a)
SELECT doc_id, n_shingles, min(other) AS component_id, count(*) AS component_size
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n_shingles
"""

DEDUPLICATED_LINES = f"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, unnest(range(len(parts))) AS number
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)),
windows AS (
    SELECT doc_id, number, max(number) OVER three AS last, list(trim(line, '{WHITE_SPACE}')) OVER three AS contents
    FROM lines WHERE trim(line, '{WHITE_SPACE}') <> ''
    WINDOW three AS (PARTITION BY doc_id ORDER BY number ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING)),
later AS (
    FROM windows WHERE len(contents) = 3 QUALIFY row_number() OVER (PARTITION BY contents ORDER BY doc_id, number) > 1),
removed AS (SELECT DISTINCT doc_id, unnest(range(number, last + 1)) AS number, true AS is_removed FROM later)
SELECT doc_id,
    if(count(line) > 0, coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (is_removed IS NULL), ''), NULL)
        AS text,
    count(is_removed) AS n_removed
FROM documents LEFT JOIN lines USING (doc_id) LEFT JOIN removed USING (doc_id, number) GROUP BY doc_id
"""
