"""DuckDB reference queries that the tests use to validate the output of some corpus jobs.

The queries read the ``documents`` and ``benchmark`` tables and assume unique ids.
"""

_LOWERCASE_TEXT_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

EXACT_DUPLICATE_GROUPS_SQL = f"""
WITH normalized AS (SELECT doc_id, {_LOWERCASE_TEXT_SQL} AS text FROM documents)
SELECT doc_id, max(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
       doc_id = max(doc_id) OVER equal AS kept, sha256(text) AS text_sha256
FROM normalized
WINDOW equal AS (PARTITION BY text)
"""

_WORDS_SQL = (
    rf"regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

BENCHMARK_CONTAMINATION_SQL = f"""
WITH texts AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
items AS (
    SELECT item_id::TEXT AS item_id, {_WORDS_SQL} AS words, least(len(words), 10) AS width
    FROM benchmark
),
windows AS (
    SELECT item_id, width, unnest(range(len(words) - width + 1)) AS item_start,
           unnest([array_to_string(words[i + 1:i + width], ' ')
                   FOR i IN range(len(words) - width + 1)]) AS passage
    FROM items
    WHERE width > 0
),
document_words AS (
    SELECT doc_id, unnest(range(len(words))) AS start, unnest(words) AS word FROM texts
),
following AS (
    SELECT doc_id, start, list(word) OVER (
        PARTITION BY doc_id ORDER BY start ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING
    ) AS words
    FROM document_words
),
passages AS (
    SELECT doc_id, start, array_to_string(words[:width], ' ') AS passage
    FROM following JOIN (SELECT DISTINCT width FROM windows) ON width <= len(words)
),
hits AS (SELECT * FROM passages JOIN windows USING (passage)),
covered AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS item_ids
    FROM (SELECT doc_id, item_id, unnest(range(start, start + width)) AS place FROM hits)
    GROUP BY doc_id
),
chains AS (
    SELECT *, start - row_number() OVER (
        PARTITION BY doc_id, item_id, start - item_start ORDER BY start
    ) AS chain
    FROM hits
),
longest AS (
    SELECT doc_id, count(*) + width - 1 AS longest_match, min(start) AS longest_start
    FROM chains
    GROUP BY doc_id, item_id, width, start - item_start, chain
    QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY longest_match DESC, longest_start) = 1
)
SELECT doc_id, len(words) AS n_words, coalesce(covered.n_hit, 0) AS n_hit,
       coalesce(n_items, 0) AS n_items, sha256(coalesce(item_ids, '')) AS items_sha256,
       covered.n_hit IS NOT NULL AS contaminated, coalesce(longest_match, 0) AS longest_match,
       longest_start
FROM texts LEFT JOIN covered USING (doc_id) LEFT JOIN longest USING (doc_id)
"""
