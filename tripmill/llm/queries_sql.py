"""DuckDB equivalents of the corpus reports that can be expressed in plain SQL."""

EXACT_DUPLICATES = r"""
WITH texts AS (
    SELECT doc_id, length(coalesce(text, '')) AS code_points,
        regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents
)
SELECT doc_id, first(doc_id) OVER by_claim AS keep_id, count(*) OVER (PARTITION BY content) AS group_size,
    row_number() OVER by_claim = 1 AS kept, sha256(content) AS text_sha256
FROM texts
WINDOW by_claim AS (PARTITION BY content ORDER BY code_points DESC, doc_id)
"""

_LOWERCASE_WORDS = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
)"""

BENCHMARK_CONTAMINATION = f"""
WITH texts AS (SELECT doc_id, {_LOWERCASE_WORDS} AS words FROM documents),
items AS (SELECT item_id::VARCHAR AS item, {_LOWERCASE_WORDS} AS words FROM benchmark),
windows AS (
    SELECT item, unnest([words[i:i + 9] FOR i IN range(1, greatest(len(words) - 8, 2))]) AS passage
    FROM items WHERE len(words) > 0
),
stretches AS (
    SELECT doc_id, unnest([{{start: i, passage: words[i:i + n - 1]}} FOR i IN range(1, len(words) - n + 2)]) AS s
    FROM texts, (SELECT DISTINCT len(passage) AS n FROM windows)
),
hit AS (
    SELECT doc_id, item, unnest(range(s.start, s.start + len(passage))) AS word
    FROM stretches JOIN windows ON s.passage = passage
),
hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT item)) AS items FROM hit GROUP BY ALL
)
SELECT doc_id, len(words) AS n_words, coalesce(hits.n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
"""

REPEATED_PASSAGES = r"""
WITH texts AS (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM documents),
words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
windows AS (
    SELECT *, string_agg(word, ' ') OVER onward AS passage, count(*) OVER onward = 20 AS whole FROM words
    WINDOW onward AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
),
starts AS (
    SELECT *, whole AND row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1 AS seen FROM windows
),
judged AS (
    SELECT doc_id, place, word, bool_or(seen) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS gone
    FROM starts
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (gone) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
"""
